-- Machines, observed and loaded hours per site and UTC day.
WITH source AS (SELECT machine, seq, ts_ms, load > 0 AND NOT isnan(load) AS loaded FROM readings WHERE ts_ms IS NOT NULL),
ordered AS (
  SELECT *, lead(ts_ms) OVER w - ts_ms AS gap, row_number() OVER w AS rn FROM source WINDOW w AS (PARTITION BY machine ORDER BY ts_ms, seq)),
gaps AS (SELECT machine AS k, quantile_cont(gap, 0.5) AS mg FROM ordered GROUP BY ALL),
timed AS (
  SELECT ordered.*, CASE WHEN gap IS NOT NULL THEN gap::DOUBLE WHEN mg > 0 THEN mg ELSE 1000.0 END AS dur
  FROM ordered JOIN gaps ON machine = k)
SELECT site, DATE '1970-01-01' + (ts_ms // 86400000 - (ts_ms % 86400000 < 0)::INT)::INT AS day, count(DISTINCT timed.machine) AS machines,
       sum(dur) / 3600000 AS observed_hours, coalesce(sum(dur) FILTER (WHERE loaded), 0) / 3600000 AS loaded_hours,
       CASE WHEN sum(dur) > 0 THEN coalesce(sum(dur) FILTER (WHERE loaded), 0) / sum(dur) ELSE 0 END AS share
FROM timed LEFT JOIN machine_sites USING (machine) GROUP BY ALL
