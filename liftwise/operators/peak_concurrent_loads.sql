-- Machines with readings and the most of them loaded at once, per site and UTC day.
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
span AS (SELECT machine, min(ts_ms) AS s0, max(ts_ms) AS s1 FROM runs GROUP BY machine),
intervals AS (
  SELECT seg.machine, s, least(e + CASE WHEN mg > 0 THEN mg ELSE 1000.0 END, lead(s) OVER (PARTITION BY seg.machine ORDER BY s)) AS e
  FROM seg JOIN gaps ON gaps._k = seg.machine WHERE state),
days AS (
  SELECT site, ts_ms // 86400000 - (ts_ms % 86400000 < 0)::INT AS d, count(DISTINCT r.machine) AS machines
  FROM readings r LEFT JOIN machine_sites USING (machine) WHERE ts_ms IS NOT NULL GROUP BY ALL),
changes AS (
  SELECT site, s::DOUBLE AS t, 1 AS c FROM intervals LEFT JOIN machine_sites USING (machine)
  UNION ALL SELECT site, e, -1 FROM intervals LEFT JOIN machine_sites USING (machine)
  UNION ALL SELECT site, (d * 86400000)::DOUBLE, 0 FROM days),
levels AS (
  SELECT site, t, sum(sum(c)) OVER (PARTITION BY site ORDER BY t) AS n FROM changes GROUP BY site, t),
peaks AS (
  SELECT site, floor(t / 86400000)::BIGINT AS d, max(n) AS n, min_by(t, (-n, t)) AS t FROM levels GROUP BY ALL)
SELECT days.site, DATE '1970-01-01' + days.d::INT AS day, machines, n::BIGINT AS peak_loaded,
       CASE WHEN n > 0 THEN t::BIGINT END AS peak_ms
FROM days JOIN peaks ON days.site IS NOT DISTINCT FROM peaks.site AND days.d = peaks.d
