-- Which forklifts have too little data for height cleaning and safety monitoring.
WITH typed AS (SELECT * REPLACE (CASE WHEN isnan(height) THEN NULL ELSE height END AS height,
    CASE WHEN isnan(speed) THEN NULL ELSE speed END AS speed, CASE WHEN isnan(on_duty) THEN NULL ELSE on_duty END AS on_duty) FROM readings),
kept AS (
  SELECT *, ts_ms IS NOT NULL AND height IS NOT NULL AS usable FROM typed
  QUALIFY NOT coalesce(on_duty = 0 AND lag(on_duty) OVER (PARTITION BY machine ORDER BY ts_ms NULLS LAST, seq) = 0, false)),
found AS (
  SELECT machine, bool_or(coalesce(height <> 0, false)) AS forklift, count(*) FILTER (WHERE usable) AS usable_rows,
         count(*) FILTER (WHERE usable AND height BETWEEN 0 AND 6.7) > 0 AS in_range,
         coalesce(max(height) FILTER (WHERE usable) > min(height) FILTER (WHERE usable), false) AS moves,
         count(*) FILTER (WHERE usable AND speed IS NOT NULL) > 0 AS has_speed
  FROM kept GROUP BY machine)
SELECT machine, CASE WHEN forklift THEN 'forklift' ELSE 'truck' END AS vehicle_type, usable_rows,
       CASE WHEN forklift THEN in_range END AS drop_ok, CASE WHEN forklift THEN moves END AS scale_ok,
       CASE WHEN forklift THEN moves AND has_speed END AS safety_ok
FROM found
