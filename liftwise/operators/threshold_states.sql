-- Strict threshold flags of every reading.
SELECT machine, seq, coalesce((CASE WHEN isnan(load) THEN NULL ELSE load END) > 0, false) AS loaded, coalesce((CASE WHEN isnan(height) THEN NULL ELSE height END) > 0.5, false) AS raised,
       coalesce((CASE WHEN isnan(height) THEN NULL ELSE height END) > 3.5, false) AS tall, coalesce((CASE WHEN isnan(speed) THEN NULL ELSE speed END) > 8, false) AS fast,
       coalesce((CASE WHEN isnan(speed) THEN NULL ELSE speed END) > 1, false) AS moving
FROM readings
