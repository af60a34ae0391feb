-- Final run states after dropping pulses and bridging 1 s gaps.
WITH timed AS (
  SELECT *, lead(ts_ms) OVER w - ts_ms AS gap, row_number() OVER w AS rn
  FROM (SELECT machine, seq, ts_ms, coalesce((CASE WHEN isnan(load) THEN NULL ELSE load END), 0) > 0.5 AS state FROM readings WHERE ts_ms IS NOT NULL AND coalesce((CASE WHEN isnan(on_duty) THEN NULL ELSE on_duty END) > 0, false)) r WINDOW w AS (PARTITION BY machine ORDER BY ts_ms, seq)),
gaps AS (SELECT machine AS _k, quantile_cont(gap, 0.5) AS mg FROM timed GROUP BY machine),
d AS (
  SELECT timed.*, CASE WHEN gap IS NOT NULL THEN gap::DOUBLE WHEN mg > 0 THEN mg ELSE 1000.0 END AS dur
  FROM timed JOIN gaps ON timed.machine = gaps._k),
flagged AS (
  SELECT *, (rn = 1 OR state IS DISTINCT FROM lag(state) OVER w) AS chg
  FROM d WINDOW w AS (PARTITION BY machine ORDER BY ts_ms, seq)),
runs AS (
  SELECT *, sum(chg::INT) OVER (PARTITION BY machine ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS run_id
  FROM flagged),
seg AS (SELECT machine, run_id, bool_or(state) AS state, sum(dur) AS dur FROM runs GROUP BY machine, run_id),
k AS (SELECT *, state AND dur >= 45000 AS keep FROM seg),
f AS (
  SELECT k.*, coalesce(p.keep, false) AND coalesce(n.keep, false) AND NOT k.state AND k.dur <= 1000 AS bridged
  FROM k LEFT JOIN k p ON p.machine = k.machine AND p.run_id = k.run_id - 1
         LEFT JOIN k n ON n.machine = k.machine AND n.run_id = k.run_id + 1),
fin AS (SELECT *, keep OR bridged AS final FROM f)
SELECT machine, run_id::BIGINT AS run_id, state, dur / 1000.0 AS duration_s, final, bridged FROM fin
