-- Daily time-weighted carrying share per annotated file.
WITH timed AS (
  SELECT *, lead(ts_ms) OVER w - ts_ms AS gap, row_number() OVER w AS rn
  FROM (SELECT source_file, seq, ts_ms, coalesce(carrying, false) AS carrying, coalesce(CASE WHEN isnan(load) THEN NULL ELSE load END, 0) > 0 AS raw_load FROM carrying_samples WHERE ts_ms IS NOT NULL) r WINDOW w AS (PARTITION BY source_file ORDER BY ts_ms, seq)),
gaps AS (SELECT source_file AS _k, quantile_cont(gap, 0.5) AS mg FROM timed GROUP BY source_file),
d AS (
  SELECT timed.*, CASE WHEN gap IS NOT NULL THEN gap::DOUBLE WHEN mg > 0 THEN mg ELSE 1000.0 END AS dur
  FROM timed JOIN gaps ON timed.source_file = gaps._k),
per AS (SELECT source_file, (ts_ms // 86400000) AS dn, sum(dur) AS ms, sum(CASE WHEN carrying THEN dur ELSE 0 END) AS cms
        FROM d GROUP BY ALL),
span AS (SELECT source_file, min(dn) AS d0, max(dn) AS d1 FROM per GROUP BY source_file),
cal AS (SELECT source_file, unnest(range(d0, d1 + 1)) AS dn FROM span)
SELECT cal.source_file, (DATE '1970-01-01' + cal.dn::INT) AS day, coalesce(cms / nullif(ms, 0), 0) AS share
FROM cal LEFT JOIN per USING (source_file, dn)
