-- Runs of equal carrying per annotated file.
WITH timed AS (
  SELECT *, lead(ts_ms) OVER w - ts_ms AS gap, row_number() OVER w AS rn
  FROM (SELECT source_file, seq, ts_ms, coalesce(carrying, false) AS carrying, coalesce(CASE WHEN isnan(load) THEN NULL ELSE load END, 0) > 0 AS raw_load FROM carrying_samples WHERE ts_ms IS NOT NULL) r WINDOW w AS (PARTITION BY source_file ORDER BY ts_ms, seq)),
gaps AS (SELECT source_file AS _k, quantile_cont(gap, 0.5) AS mg FROM timed GROUP BY source_file),
d AS (
  SELECT timed.*, CASE WHEN gap IS NOT NULL THEN gap::DOUBLE WHEN mg > 0 THEN mg ELSE 1000.0 END AS dur
  FROM timed JOIN gaps ON timed.source_file = gaps._k),
flagged AS (
  SELECT *, (rn = 1 OR carrying <> lag(carrying) OVER w) AS chg
  FROM d WINDOW w AS (PARTITION BY source_file ORDER BY ts_ms, seq)),
runs AS (
  SELECT *, sum(chg::INT) OVER (PARTITION BY source_file ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS run_id
  FROM flagged)
SELECT source_file, run_id::BIGINT AS run_id, bool_or(carrying) AS carrying, min(ts_ms) AS start_ms,
       max(ts_ms) AS end_ms, sum(dur) / 1000.0 AS duration_s
FROM runs GROUP BY source_file, run_id
