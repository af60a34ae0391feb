-- 30-bin histogram of carrying run lengths in minutes per annotated file.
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
  FROM flagged),
seg AS (SELECT source_file, run_id, bool_or(carrying) AS c, sum(dur) / 60000.0 AS x FROM runs GROUP BY ALL),
r AS (SELECT source_file, min(x) AS lo0, max(x) AS hi0 FROM seg WHERE c GROUP BY source_file),
rr AS (SELECT source_file, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
              CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r),
cnt AS (SELECT seg.source_file, least(greatest(floor((x - lo) / ((hi - lo) / 30.0))::INT + 1, 1), 30) AS bin,
               count(*) AS n FROM seg JOIN rr USING (source_file) WHERE c GROUP BY ALL),
grid AS (SELECT source_file, lo, hi, unnest(range(1, 31)) AS bin FROM rr)
SELECT grid.source_file, bin::INT AS bin, lo + (bin - 1) * ((hi - lo) / 30.0) AS bin_start_min,
       lo + bin * ((hi - lo) / 30.0) AS bin_end_min, coalesce(n, 0)::BIGINT AS runs
FROM grid LEFT JOIN cnt USING (source_file, bin)
