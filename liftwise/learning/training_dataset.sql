-- Four features, missing as 0, and the 0/1 target of every labelled sample.
WITH files AS (
  SELECT * FROM carrying_samples WHERE source_file LIKE '%\_forklift%.csv' ESCAPE '\'
    AND source_file IN (SELECT source_file FROM carrying_samples GROUP BY source_file HAVING count(carrying) > 0)),
train AS (
  SELECT source_file, seq, coalesce((CASE WHEN isnan(height) THEN NULL ELSE height END), 0.0) AS height, coalesce((CASE WHEN isnan(load) THEN NULL ELSE load END), 0.0) AS load,
         coalesce((CASE WHEN isnan(speed) THEN NULL ELSE speed END), 0.0) AS speed, coalesce((CASE WHEN isnan(on_duty) THEN NULL ELSE on_duty END), 0.0) AS on_duty, carrying::INT AS target
  FROM files WHERE carrying IS NOT NULL)
SELECT * FROM train
