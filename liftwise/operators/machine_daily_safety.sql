-- Unsafe driving per machine and UTC day.
WITH source AS (SELECT * FROM readings WHERE ts_ms IS NOT NULL AND (height IS NOT NULL AND NOT isnan(height)) AND (speed IS NOT NULL AND NOT isnan(speed))),
ordered AS (
  SELECT *, lead(ts_ms) OVER w - ts_ms AS gap, row_number() OVER w AS rn FROM source WINDOW w AS (PARTITION BY machine ORDER BY ts_ms, seq)),
gaps AS (SELECT machine AS k, quantile_cont(gap, 0.5) AS mg FROM ordered GROUP BY ALL),
timed AS (
  SELECT ordered.*, CASE WHEN gap IS NOT NULL THEN gap::DOUBLE WHEN mg > 0 THEN mg ELSE 1000.0 END AS dur
  FROM ordered JOIN gaps ON machine = k),
states AS (
  SELECT *, height > 0.5 AND speed > 8 AS os, height > 3.5 AND speed > 1 AS tm FROM timed),
driven AS (
  SELECT *, os AND NOT coalesce(lag(os) OVER w, false) AS os_in, tm AND NOT coalesce(lag(tm) OVER w, false) AS tm_in
  FROM states WINDOW w AS (PARTITION BY machine ORDER BY ts_ms, seq))
SELECT machine, DATE '1970-01-01' + (ts_ms // 86400000 - (ts_ms % 86400000 < 0)::INT)::INT AS day, sum(dur) / 3600000 AS hours_observed,
       count(*) FILTER (WHERE os_in) AS overspeed_events, coalesce(sum(dur) FILTER (WHERE os), 0) / 1000 AS overspeed_seconds,
       count(*) FILTER (WHERE tm_in) AS tall_moving_events, coalesce(sum(dur) FILTER (WHERE tm), 0) / 1000 AS tall_moving_seconds
FROM driven GROUP BY ALL
