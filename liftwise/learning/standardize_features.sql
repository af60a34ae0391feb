-- Z-scores with the mean and population standard deviation of all rows.
WITH files AS (
  SELECT * FROM carrying_samples WHERE source_file LIKE '%\_forklift%.csv' ESCAPE '\'
    AND source_file IN (SELECT source_file FROM carrying_samples GROUP BY source_file HAVING count(carrying) > 0)),
train AS (
  SELECT source_file, seq, coalesce((CASE WHEN isnan(height) THEN NULL ELSE height END), 0.0) AS height, coalesce((CASE WHEN isnan(load) THEN NULL ELSE load END), 0.0) AS load,
         coalesce((CASE WHEN isnan(speed) THEN NULL ELSE speed END), 0.0) AS speed, coalesce((CASE WHEN isnan(on_duty) THEN NULL ELSE on_duty END), 0.0) AS on_duty, carrying::INT AS target
  FROM files WHERE carrying IS NOT NULL),
s AS (SELECT avg(height) AS mh, stddev_pop(height) AS sh, avg(load) AS ml, stddev_pop(load) AS sl,
             avg(speed) AS ms, stddev_pop(speed) AS ss, avg(on_duty) AS mo, stddev_pop(on_duty) AS so FROM train)
SELECT source_file, seq,
       (height - mh) / CASE WHEN sh > 0 THEN sh ELSE 1 END AS z_height,
       (load - ml) / CASE WHEN sl > 0 THEN sl ELSE 1 END AS z_load,
       (speed - ms) / CASE WHEN ss > 0 THEN ss ELSE 1 END AS z_speed,
       (on_duty - mo) / CASE WHEN so > 0 THEN so ELSE 1 END AS z_on_duty, target
FROM train, s
