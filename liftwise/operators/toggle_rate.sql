-- Changes of the load and raised-fork states, total and per hour.
WITH timed AS (
  SELECT *, lead(ts_ms) OVER w - ts_ms AS gap, row_number() OVER w AS rn
  FROM (SELECT machine, seq, ts_ms, coalesce((CASE WHEN isnan(load) THEN NULL ELSE load END), 0) > 0 AS loaded, coalesce((CASE WHEN isnan(height) THEN NULL ELSE height END) > 0.5, false) AS raised FROM readings WHERE ts_ms IS NOT NULL) r WINDOW w AS (PARTITION BY machine ORDER BY ts_ms, seq)),
gaps AS (SELECT machine AS _k, quantile_cont(gap, 0.5) AS mg FROM timed GROUP BY machine),
d AS (
  SELECT timed.*, CASE WHEN gap IS NOT NULL THEN gap::DOUBLE WHEN mg > 0 THEN mg ELSE 1000.0 END AS dur
  FROM timed JOIN gaps ON timed.machine = gaps._k),
c AS (
  SELECT *, (rn = 1 OR loaded <> lag(loaded) OVER w) AS lc, (rn = 1 OR raised <> lag(raised) OVER w) AS rc
  FROM d WINDOW w AS (PARTITION BY machine ORDER BY ts_ms, seq)),
m AS (SELECT machine, sum(dur) / 3600000.0 AS hours, greatest(count(*) FILTER (WHERE lc) - 1, 0) AS lt,
             greatest(count(*) FILTER (WHERE rc) - 1, 0) AS rt FROM c GROUP BY machine)
SELECT machine, hours, lt::BIGINT AS load_toggles, coalesce(lt / nullif(hours, 0), 0) AS load_toggles_per_hour,
       rt::BIGINT AS raised_toggles, coalesce(rt / nullif(hours, 0), 0) AS raised_toggles_per_hour
FROM m
