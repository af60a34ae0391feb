-- Hours observed and the time-weighted loaded share per machine.
WITH timed AS (
  SELECT *, lead(ts_ms) OVER w - ts_ms AS gap, row_number() OVER w AS rn
  FROM (SELECT machine, seq, ts_ms, coalesce((CASE WHEN isnan(load) THEN NULL ELSE load END), 0) > 0 AS loaded FROM readings WHERE ts_ms IS NOT NULL) r WINDOW w AS (PARTITION BY machine ORDER BY ts_ms, seq)),
gaps AS (SELECT machine AS _k, quantile_cont(gap, 0.5) AS mg FROM timed GROUP BY machine),
d AS (
  SELECT timed.*, CASE WHEN gap IS NOT NULL THEN gap::DOUBLE WHEN mg > 0 THEN mg ELSE 1000.0 END AS dur
  FROM timed JOIN gaps ON timed.machine = gaps._k)
SELECT machine, sum(dur) / 3600000.0 AS total_hours,
       sum(CASE WHEN loaded THEN dur ELSE 0 END) / 1000.0 AS loaded_s,
       coalesce(sum(CASE WHEN loaded THEN dur ELSE 0 END) / nullif(sum(dur), 0), 0) AS duty_cycle
FROM d GROUP BY machine
