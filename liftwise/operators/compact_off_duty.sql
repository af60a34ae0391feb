-- Readings without repeated off-duty rows.
WITH marked AS (
  SELECT *, coalesce((CASE WHEN isnan(on_duty) THEN NULL ELSE on_duty END) = 0, false) AS z,
         coalesce(lag(coalesce((CASE WHEN isnan(on_duty) THEN NULL ELSE on_duty END) = 0, false)) OVER (PARTITION BY machine ORDER BY ts_ms NULLS LAST, seq), false) AS pz
  FROM readings),
kept AS (SELECT * FROM marked WHERE NOT (z AND pz))
SELECT machine, seq, fffid, height, load, on_duty, ts_ms, latitude, longitude, speed FROM kept
