-- Loaded runs extended by the typical gap, with each machine's observed span.
WITH timed AS (
  SELECT *, lead(ts_ms) OVER w - ts_ms AS gap, row_number() OVER w AS rn
  FROM (SELECT machine, seq, ts_ms, coalesce((CASE WHEN isnan(load) THEN NULL ELSE load END), 0) > 0 AS loaded FROM readings WHERE ts_ms IS NOT NULL) r WINDOW w AS (PARTITION BY machine ORDER BY ts_ms, seq)),
gaps AS (SELECT machine AS _k, quantile_cont(gap, 0.5) AS mg FROM timed GROUP BY machine),
d AS (
  SELECT timed.*, CASE WHEN gap IS NOT NULL THEN gap::DOUBLE WHEN mg > 0 THEN mg ELSE 1000.0 END AS dur
  FROM timed JOIN gaps ON timed.machine = gaps._k),
flagged AS (
  SELECT *, (rn = 1 OR loaded IS DISTINCT FROM lag(loaded) OVER w) AS chg
  FROM d WINDOW w AS (PARTITION BY machine ORDER BY ts_ms, seq)),
runs AS (
  SELECT *, sum(chg::INT) OVER (PARTITION BY machine ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS run_id
  FROM flagged),
seg AS (SELECT machine, run_id, bool_or(loaded) AS state, min(ts_ms) AS s, max(ts_ms) AS e FROM runs GROUP BY ALL),
span AS (SELECT machine, min(ts_ms) AS s0, max(ts_ms) AS s1 FROM runs GROUP BY machine)
SELECT seg.machine, run_id::BIGINT AS run_id, s AS start_ms,
       (e + CASE WHEN mg > 0 THEN mg ELSE 1000.0 END)::DOUBLE AS end_ms, s0 AS span_start_ms, s1 AS span_end_ms
FROM seg JOIN span USING (machine) JOIN gaps ON gaps._k = seg.machine
WHERE state
