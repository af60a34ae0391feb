-- Raw lines that cannot become a valid reading, with the first rule broken.
WITH l AS (SELECT *, regexp_replace(line, '\r$', '') AS t FROM raw_lines),
p AS (SELECT *, string_split(t, ';') AS f FROM l WHERE t <> '')
SELECT drop_id, file_name, line_no, line,
  CASE WHEN len(f) <> 8 THEN 'field_count'
       WHEN (CASE WHEN regexp_matches(trim(f[5]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[5]) AS DOUBLE)) THEN TRY_CAST(trim(f[5]) AS DOUBLE) END) IS NULL THEN 'timestamp'
       WHEN (trim(f[2]) <> '' AND (CASE WHEN regexp_matches(trim(f[2]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[2]) AS DOUBLE)) THEN TRY_CAST(trim(f[2]) AS DOUBLE) END) IS NULL) OR (trim(f[3]) <> '' AND (CASE WHEN regexp_matches(trim(f[3]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[3]) AS DOUBLE)) THEN TRY_CAST(trim(f[3]) AS DOUBLE) END) IS NULL)
         OR (trim(f[4]) <> '' AND (CASE WHEN regexp_matches(trim(f[4]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[4]) AS DOUBLE)) THEN TRY_CAST(trim(f[4]) AS DOUBLE) END) IS NULL) OR (trim(f[6]) <> '' AND (CASE WHEN regexp_matches(trim(f[6]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[6]) AS DOUBLE)) THEN TRY_CAST(trim(f[6]) AS DOUBLE) END) IS NULL)
         OR (trim(f[7]) <> '' AND (CASE WHEN regexp_matches(trim(f[7]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[7]) AS DOUBLE)) THEN TRY_CAST(trim(f[7]) AS DOUBLE) END) IS NULL) OR (trim(f[8]) <> '' AND (CASE WHEN regexp_matches(trim(f[8]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[8]) AS DOUBLE)) THEN TRY_CAST(trim(f[8]) AS DOUBLE) END) IS NULL) THEN 'number'
  END AS reason
FROM p
WHERE len(f) <> 8 OR (CASE WHEN regexp_matches(trim(f[5]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[5]) AS DOUBLE)) THEN TRY_CAST(trim(f[5]) AS DOUBLE) END) IS NULL
   OR (trim(f[2]) <> '' AND (CASE WHEN regexp_matches(trim(f[2]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[2]) AS DOUBLE)) THEN TRY_CAST(trim(f[2]) AS DOUBLE) END) IS NULL) OR (trim(f[3]) <> '' AND (CASE WHEN regexp_matches(trim(f[3]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[3]) AS DOUBLE)) THEN TRY_CAST(trim(f[3]) AS DOUBLE) END) IS NULL)
   OR (trim(f[4]) <> '' AND (CASE WHEN regexp_matches(trim(f[4]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[4]) AS DOUBLE)) THEN TRY_CAST(trim(f[4]) AS DOUBLE) END) IS NULL) OR (trim(f[6]) <> '' AND (CASE WHEN regexp_matches(trim(f[6]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[6]) AS DOUBLE)) THEN TRY_CAST(trim(f[6]) AS DOUBLE) END) IS NULL)
   OR (trim(f[7]) <> '' AND (CASE WHEN regexp_matches(trim(f[7]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[7]) AS DOUBLE)) THEN TRY_CAST(trim(f[7]) AS DOUBLE) END) IS NULL) OR (trim(f[8]) <> '' AND (CASE WHEN regexp_matches(trim(f[8]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[8]) AS DOUBLE)) THEN TRY_CAST(trim(f[8]) AS DOUBLE) END) IS NULL)
