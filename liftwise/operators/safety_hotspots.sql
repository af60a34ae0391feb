-- Unsafe driving of cleaned forklifts per square of the map.
WITH cleaned AS (
-- The cleaned stage: forklift heights scaled per machine onto 0 to 6.7.
WITH marked AS (
  SELECT *, coalesce((CASE WHEN isnan(on_duty) THEN NULL ELSE on_duty END) = 0, false) AS z,
         coalesce(lag(coalesce((CASE WHEN isnan(on_duty) THEN NULL ELSE on_duty END) = 0, false)) OVER (PARTITION BY machine ORDER BY ts_ms NULLS LAST, seq), false) AS pz
  FROM readings),
kept AS (SELECT * FROM marked WHERE NOT (z AND pz)),
fk AS (SELECT machine FROM kept GROUP BY machine HAVING bool_or(coalesce((CASE WHEN isnan(height) THEN NULL ELSE height END) <> 0, false))),
stage AS (SELECT machine, seq, fffid, height, load, on_duty, ts_ms, latitude, longitude, speed
          FROM kept WHERE machine IN (SELECT machine FROM fk)),
u AS (SELECT * FROM stage WHERE ts_ms IS NOT NULL AND height IS NOT NULL AND NOT isnan(height)),
b AS (SELECT machine, min(height) AS a, max(height) AS bb FROM u GROUP BY machine)
SELECT u.machine, seq, fffid, least(greatest((height - a) / (bb - a), 0.0), 1.0) * 6.7 AS height, load,
       on_duty, ts_ms, latitude, longitude, speed
FROM u JOIN b USING (machine)
),
source AS (SELECT * FROM cleaned WHERE (speed IS NOT NULL AND NOT isnan(speed))),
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
SELECT CASE WHEN (latitude IS NOT NULL AND NOT isnan(latitude)) AND (longitude IS NOT NULL AND NOT isnan(longitude)) AND (latitude <> 0 OR longitude <> 0) THEN floor(round(latitude * 1000000) / 1000)::BIGINT END AS cell_lat,
       CASE WHEN (latitude IS NOT NULL AND NOT isnan(latitude)) AND (longitude IS NOT NULL AND NOT isnan(longitude)) AND (latitude <> 0 OR longitude <> 0) THEN floor(round(longitude * 1000000) / 1000)::BIGINT END AS cell_lon,
       count(DISTINCT machine) AS machines, sum(dur) / 3600000 AS hours_observed,
       count(*) FILTER (WHERE os_in) AS overspeed_events, coalesce(sum(dur) FILTER (WHERE os), 0) / 1000 AS overspeed_seconds,
       count(*) FILTER (WHERE tm_in) AS tall_moving_events, coalesce(sum(dur) FILTER (WHERE tm), 0) / 1000 AS tall_moving_seconds
FROM driven GROUP BY ALL
