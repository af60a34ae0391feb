-- Fleet totals of compaction.
WITH marked AS (
  SELECT *, coalesce((CASE WHEN isnan(on_duty) THEN NULL ELSE on_duty END) = 0, false) AS z,
         coalesce(lag(coalesce((CASE WHEN isnan(on_duty) THEN NULL ELSE on_duty END) = 0, false)) OVER (PARTITION BY machine ORDER BY ts_ms NULLS LAST, seq), false) AS pz
  FROM readings),
kept AS (SELECT * FROM marked WHERE NOT (z AND pz)),
s AS (SELECT machine, count(*) AS t, count(*) FILTER (WHERE z AND pz) AS dl,
             100.0 * count(*) FILTER (WHERE z AND pz) / count(*) AS pct FROM marked GROUP BY machine)
SELECT count(*)::BIGINT AS files, sum(t)::BIGINT AS original_rows, sum(dl)::BIGINT AS deleted_rows,
       (sum(t) - sum(dl))::BIGINT AS kept_rows, avg(pct) AS mean_pct_deleted, max(pct) AS max_pct_deleted,
       min(pct) AS min_pct_deleted, count(*) FILTER (WHERE pct = 0)::BIGINT AS files_zero_deleted,
       (sum(t) - sum(dl)) / sum(t) AS kept_share, sum(dl) / sum(t) AS deleted_share
FROM s
