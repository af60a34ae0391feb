-- Forklift when any height surviving compaction is non-zero.
WITH marked AS (
  SELECT *, coalesce((CASE WHEN isnan(on_duty) THEN NULL ELSE on_duty END) = 0, false) AS z,
         coalesce(lag(coalesce((CASE WHEN isnan(on_duty) THEN NULL ELSE on_duty END) = 0, false)) OVER (PARTITION BY machine ORDER BY ts_ms NULLS LAST, seq), false) AS pz
  FROM readings),
kept AS (SELECT * FROM marked WHERE NOT (z AND pz))
SELECT machine, CASE WHEN bool_or(coalesce((CASE WHEN isnan(height) THEN NULL ELSE height END) <> 0, false)) THEN 'forklift' ELSE 'truck' END AS vehicle_type
FROM kept GROUP BY machine
