-- Defect counts of each machine's readings.
WITH o AS (
  SELECT *, max(ts_ms) OVER (PARTITION BY machine ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm,
         lag(fffid) OVER w AS pf, lag(height) OVER w AS ph, lag(load) OVER w AS pl, lag(on_duty) OVER w AS po,
         lag(ts_ms) OVER w AS pt, lag(latitude) OVER w AS pla, lag(longitude) OVER w AS plo, lag(speed) OVER w AS ps,
         row_number() OVER w AS rn
  FROM readings WINDOW w AS (PARTITION BY machine ORDER BY seq)),
t AS (SELECT machine, sum(k)::BIGINT AS tied FROM (SELECT machine, ts_ms, count(*) AS k FROM readings
      WHERE ts_ms IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY machine),
a AS (
  SELECT machine, count(*) AS total_rows, count(*) FILTER (WHERE ts_ms IS NULL) AS null_ts,
         count(*) FILTER (WHERE height IS NULL OR isnan(height)) AS missing_height,
         count(*) FILTER (WHERE load IS NULL) AS missing_load, count(*) FILTER (WHERE on_duty IS NULL) AS missing_on_duty,
         count(*) FILTER (WHERE speed IS NULL) AS missing_speed,
         count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL OR (latitude = 0 AND longitude = 0)) AS no_fix,
         count(*) FILTER (WHERE ts_ms IS NOT NULL AND ts_ms < pm) AS late_rows,
         count(*) FILTER (WHERE rn > 1 AND fffid IS NOT DISTINCT FROM pf AND height IS NOT DISTINCT FROM ph
                          AND load IS NOT DISTINCT FROM pl AND on_duty IS NOT DISTINCT FROM po
                          AND ts_ms IS NOT DISTINCT FROM pt AND latitude IS NOT DISTINCT FROM pla
                          AND longitude IS NOT DISTINCT FROM plo AND speed IS NOT DISTINCT FROM ps) AS repeated_lines
  FROM o GROUP BY machine)
SELECT a.machine, total_rows::BIGINT AS total_rows, null_ts::BIGINT AS null_ts, missing_height::BIGINT AS missing_height,
       missing_load::BIGINT AS missing_load, missing_on_duty::BIGINT AS missing_on_duty, missing_speed::BIGINT AS missing_speed,
       no_fix::BIGINT AS no_fix, late_rows::BIGINT AS late_rows, repeated_lines::BIGINT AS repeated_lines,
       coalesce(tied, 0)::BIGINT AS tied_ts
FROM a LEFT JOIN t USING (machine)
