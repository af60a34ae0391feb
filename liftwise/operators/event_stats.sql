-- Seconds above 8 km/h and how often each machine starts speeding.
WITH timed AS (
  SELECT *, lead(ts_ms) OVER w - ts_ms AS gap, row_number() OVER w AS rn
  FROM (SELECT machine, seq, ts_ms, coalesce((CASE WHEN isnan(speed) THEN NULL ELSE speed END) > 8, false) AS m FROM readings WHERE ts_ms IS NOT NULL) r WINDOW w AS (PARTITION BY machine ORDER BY ts_ms, seq)),
gaps AS (SELECT machine AS _k, quantile_cont(gap, 0.5) AS mg FROM timed GROUP BY machine),
d AS (
  SELECT timed.*, CASE WHEN gap IS NOT NULL THEN gap::DOUBLE WHEN mg > 0 THEN mg ELSE 1000.0 END AS dur
  FROM timed JOIN gaps ON timed.machine = gaps._k),
c AS (SELECT *, m AND NOT coalesce(lag(m) OVER (PARTITION BY machine ORDER BY ts_ms, seq), false) AS e FROM d)
SELECT machine, sum(CASE WHEN m THEN dur ELSE 0 END) / 1000.0 AS seconds, count(*) FILTER (WHERE e)::BIGINT AS entries
FROM c GROUP BY machine
