-- Carrying share per file and period of six hours, a week and a month.
WITH source AS (SELECT source_file, seq, ts_ms, coalesce(carrying, false) AS carrying FROM carrying_samples WHERE ts_ms IS NOT NULL),
ordered AS (
  SELECT *, lead(ts_ms) OVER w - ts_ms AS gap, row_number() OVER w AS rn FROM source WINDOW w AS (PARTITION BY source_file ORDER BY ts_ms, seq)),
gaps AS (SELECT source_file AS k, quantile_cont(gap, 0.5) AS mg FROM ordered GROUP BY ALL),
timed AS (
  SELECT ordered.*, CASE WHEN gap IS NOT NULL THEN gap::DOUBLE WHEN mg > 0 THEN mg ELSE 1000.0 END AS dur
  FROM ordered JOIN gaps ON source_file = k),
days AS (SELECT *, epoch_ms(ts_ms) AS t FROM timed),
periods AS (
  SELECT *, '6h' AS frequency, time_bucket(INTERVAL 6 HOURS, t, TIMESTAMP '2000-01-01') AS bucket, INTERVAL 6 HOURS AS step FROM days
  UNION ALL SELECT *, 'W', date_trunc('week', t)::TIMESTAMP + INTERVAL 6 DAYS, INTERVAL 7 DAYS FROM days
  UNION ALL SELECT *, 'MS', date_trunc('month', t)::TIMESTAMP, INTERVAL 1 MONTH FROM days),
sums AS (
  SELECT source_file, frequency, step, bucket, sum(dur) AS ms, coalesce(sum(dur) FILTER (WHERE carrying), 0) AS c FROM periods GROUP BY ALL),
every AS (
  SELECT source_file, frequency, unnest(generate_series(min(bucket), max(bucket), any_value(step))) AS bucket
  FROM sums GROUP BY source_file, frequency)
SELECT source_file, frequency, bucket, CASE WHEN ms > 0 THEN c / ms ELSE 0 END AS share
FROM every LEFT JOIN sums USING (source_file, frequency, bucket)
