-- Forklift heights capped at 0 and 6.7.
WITH marked AS (
  SELECT *, coalesce((CASE WHEN isnan(on_duty) THEN NULL ELSE on_duty END) = 0, false) AS z,
         coalesce(lag(coalesce((CASE WHEN isnan(on_duty) THEN NULL ELSE on_duty END) = 0, false)) OVER (PARTITION BY machine ORDER BY ts_ms NULLS LAST, seq), false) AS pz
  FROM readings),
kept AS (SELECT * FROM marked WHERE NOT (z AND pz)),
fk AS (SELECT machine FROM kept GROUP BY machine HAVING bool_or(coalesce((CASE WHEN isnan(height) THEN NULL ELSE height END) <> 0, false))),
stage AS (SELECT machine, seq, fffid, height, load, on_duty, ts_ms, latitude, longitude, speed
          FROM kept WHERE machine IN (SELECT machine FROM fk))
SELECT machine, seq, fffid, least(greatest(height, 0.0), 6.7) AS height, load, on_duty, ts_ms, latitude,
       longitude, speed
FROM stage WHERE ts_ms IS NOT NULL AND height IS NOT NULL AND NOT isnan(height)
