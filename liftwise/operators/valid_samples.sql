-- The load-health policy: timed rows, missing load as 0.
SELECT machine, seq, fffid, height, coalesce((CASE WHEN isnan(load) THEN NULL ELSE load END), 0.0) AS load, on_duty, ts_ms, latitude, longitude, speed
FROM readings WHERE ts_ms IS NOT NULL
