-- Annotated forklift files carrying a label, stacked.
WITH files AS (
  SELECT * FROM carrying_samples WHERE source_file LIKE '%\_forklift%.csv' ESCAPE '\'
    AND source_file IN (SELECT source_file FROM carrying_samples GROUP BY source_file HAVING count(carrying) > 0))
SELECT source_file, seq, fffid, height, load, on_duty, ts_ms, latitude, longitude, speed, carrying FROM files
