-- A table written and read back holds the readings unchanged.
SELECT machine, seq, fffid, height, load, on_duty, ts_ms, latitude, longitude, speed FROM readings
