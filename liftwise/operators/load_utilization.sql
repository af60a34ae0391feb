-- Daily loaded share per machine, empty days as zero.
WITH timed AS (
  SELECT *, lead(ts_ms) OVER w - ts_ms AS gap, row_number() OVER w AS rn
  FROM (SELECT machine, seq, ts_ms, coalesce((CASE WHEN isnan(load) THEN NULL ELSE load END), 0) > 0 AS loaded FROM readings WHERE ts_ms IS NOT NULL) r WINDOW w AS (PARTITION BY machine ORDER BY ts_ms, seq)),
gaps AS (SELECT machine AS _k, quantile_cont(gap, 0.5) AS mg FROM timed GROUP BY machine),
d AS (
  SELECT timed.*, CASE WHEN gap IS NOT NULL THEN gap::DOUBLE WHEN mg > 0 THEN mg ELSE 1000.0 END AS dur
  FROM timed JOIN gaps ON timed.machine = gaps._k),
per AS (SELECT machine, (ts_ms // 86400000) AS dn, sum(dur) AS ms, sum(CASE WHEN loaded THEN dur ELSE 0 END) AS lms
        FROM d GROUP BY ALL),
span AS (SELECT machine, min(dn) AS d0, max(dn) AS d1 FROM per GROUP BY machine),
cal AS (SELECT machine, unnest(range(d0, d1 + 1)) AS dn FROM span)
SELECT cal.machine, make_timestamp(cal.dn * 86400000000) AS bucket, coalesce(lms / nullif(ms, 0), 0) AS share
FROM cal LEFT JOIN per USING (machine, dn)
