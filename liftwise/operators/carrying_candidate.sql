-- Undebounced carrying candidate of every reading.
WITH trust AS (
  SELECT machine, count(*) FILTER (WHERE coalesce((CASE WHEN isnan(load) THEN NULL ELSE load END), 0) > 0.5) AS loaded_rows,
         count(*) FILTER (WHERE coalesce((CASE WHEN isnan(load) THEN NULL ELSE load END), 0) > 0.5 AND coalesce((CASE WHEN isnan(height) THEN NULL ELSE height END), 0) > 0.35) AS overlap_rows,
         bool_or((CASE WHEN isnan(height) THEN NULL ELSE height END) IS NOT NULL) AS has_h
  FROM readings GROUP BY machine),
trusted AS (
  SELECT machine, loaded_rows, overlap_rows,
         coalesce(overlap_rows / nullif(loaded_rows, 0), 0) AS overlap_ratio,
         has_h AND overlap_rows >= 10 AND (loaded_rows < 100 OR coalesce(overlap_rows / nullif(loaded_rows, 0), 0) >= 0.05) AS trusted
  FROM trust),
cand AS (
  SELECT r.*, coalesce((CASE WHEN isnan(r.load) THEN NULL ELSE r.load END), 0) > 0.5
         AND (NOT t.trusted OR coalesce((CASE WHEN isnan(r.height) THEN NULL ELSE r.height END), 0) > 0.35)
         AND ((CASE WHEN isnan(r.speed) THEN NULL ELSE r.speed END) IS NULL OR (CASE WHEN isnan(r.speed) THEN NULL ELSE r.speed END) <= 7.2) AS candidate
  FROM readings r JOIN trusted t USING (machine))
SELECT machine, seq, candidate FROM cand
