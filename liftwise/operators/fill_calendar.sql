-- Daily readings and seconds per machine, silent days as zero.
WITH timed AS (
  SELECT *, lead(ts_ms) OVER w - ts_ms AS gap, row_number() OVER w AS rn
  FROM (SELECT machine, seq, ts_ms FROM readings WHERE ts_ms IS NOT NULL) r WINDOW w AS (PARTITION BY machine ORDER BY ts_ms, seq)),
gaps AS (SELECT machine AS _k, quantile_cont(gap, 0.5) AS mg FROM timed GROUP BY machine),
d AS (
  SELECT timed.*, CASE WHEN gap IS NOT NULL THEN gap::DOUBLE WHEN mg > 0 THEN mg ELSE 1000.0 END AS dur
  FROM timed JOIN gaps ON timed.machine = gaps._k),
per AS (SELECT machine, (epoch_ms(0) + to_days((ts_ms // 86400000)::INT))::DATE AS day, count(*) AS n, sum(dur) AS ms
        FROM d GROUP BY ALL),
span AS (SELECT machine, min(day) AS d0, max(day) AS d1 FROM per GROUP BY machine),
cal AS (SELECT machine, unnest(generate_series(d0, d1, INTERVAL 1 DAY))::DATE AS day FROM span)
SELECT cal.machine, cal.day, coalesce(n, 0)::BIGINT AS readings, coalesce(ms, 0) / 1000.0 AS seconds
FROM cal LEFT JOIN per USING (machine, day)
