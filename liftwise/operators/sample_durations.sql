-- Each timed reading holds until the next one; the last gets the median gap.
WITH timed AS (
  SELECT *, lead(ts_ms) OVER w - ts_ms AS gap, row_number() OVER w AS rn
  FROM (SELECT machine, seq, ts_ms FROM readings WHERE ts_ms IS NOT NULL) r WINDOW w AS (PARTITION BY machine ORDER BY ts_ms, seq)),
gaps AS (SELECT machine AS _k, quantile_cont(gap, 0.5) AS mg FROM timed GROUP BY machine),
d AS (
  SELECT timed.*, CASE WHEN gap IS NOT NULL THEN gap::DOUBLE WHEN mg > 0 THEN mg ELSE 1000.0 END AS dur
  FROM timed JOIN gaps ON timed.machine = gaps._k)
SELECT machine, seq, ts_ms, dur / 1000.0 AS duration_s FROM d
