-- Readings that may carry: a time and on duty.
SELECT machine, seq, ts_ms IS NOT NULL AND coalesce((CASE WHEN isnan(on_duty) THEN NULL ELSE on_duty END) > 0, false) AS eligible FROM readings
