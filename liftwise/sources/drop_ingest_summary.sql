-- Per drop: files, lines, blank and rejected lines, machines.
WITH l AS (SELECT *, regexp_replace(line, '\r$', '') AS t FROM raw_lines),
p AS (SELECT *, string_split(t, ';') AS f FROM l),
j AS (
  SELECT drop_id, file_name, t = '' AS blank,
         t <> '' AND (len(f) <> 8 OR (CASE WHEN regexp_matches(trim(f[5]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[5]) AS DOUBLE)) THEN TRY_CAST(trim(f[5]) AS DOUBLE) END) IS NULL
           OR (trim(f[2]) <> '' AND (CASE WHEN regexp_matches(trim(f[2]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[2]) AS DOUBLE)) THEN TRY_CAST(trim(f[2]) AS DOUBLE) END) IS NULL) OR (trim(f[3]) <> '' AND (CASE WHEN regexp_matches(trim(f[3]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[3]) AS DOUBLE)) THEN TRY_CAST(trim(f[3]) AS DOUBLE) END) IS NULL)
           OR (trim(f[4]) <> '' AND (CASE WHEN regexp_matches(trim(f[4]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[4]) AS DOUBLE)) THEN TRY_CAST(trim(f[4]) AS DOUBLE) END) IS NULL) OR (trim(f[6]) <> '' AND (CASE WHEN regexp_matches(trim(f[6]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[6]) AS DOUBLE)) THEN TRY_CAST(trim(f[6]) AS DOUBLE) END) IS NULL)
           OR (trim(f[7]) <> '' AND (CASE WHEN regexp_matches(trim(f[7]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[7]) AS DOUBLE)) THEN TRY_CAST(trim(f[7]) AS DOUBLE) END) IS NULL) OR (trim(f[8]) <> '' AND (CASE WHEN regexp_matches(trim(f[8]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[8]) AS DOUBLE)) THEN TRY_CAST(trim(f[8]) AS DOUBLE) END) IS NULL)) AS rej
  FROM p),
a AS (SELECT drop_id, count(DISTINCT file_name) AS files,
             count(DISTINCT file_name) FILTER (WHERE file_name LIKE '%.csv') AS csv_files,
             count(*) AS lines, count(*) FILTER (WHERE blank) AS blank_lines, count(*) FILTER (WHERE rej) AS rejected
      FROM j GROUP BY drop_id)
SELECT d.drop_id, d.committed_at, coalesce(files, 0)::BIGINT AS files, coalesce(csv_files, 0)::BIGINT AS csv_files,
       coalesce(lines, 0)::BIGINT AS lines, coalesce(blank_lines, 0)::BIGINT AS blank_lines,
       coalesce(rejected, 0)::BIGINT AS rejected, coalesce(csv_files, 0)::BIGINT AS machines
FROM drops d LEFT JOIN a USING (drop_id)
