-- Every raw line parsed into typed fields, with field and bad-field counts.
WITH l AS (SELECT *, string_split(regexp_replace(line, '\r$', ''), ';') AS f FROM raw_lines)
SELECT drop_id, file_name, line_no, f[1] AS fffid, (CASE WHEN regexp_matches(trim(f[2]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[2]) AS DOUBLE)) THEN TRY_CAST(trim(f[2]) AS DOUBLE) END) AS height, (CASE WHEN regexp_matches(trim(f[3]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[3]) AS DOUBLE)) THEN TRY_CAST(trim(f[3]) AS DOUBLE) END) AS load,
       (CASE WHEN regexp_matches(trim(f[4]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[4]) AS DOUBLE)) THEN TRY_CAST(trim(f[4]) AS DOUBLE) END) AS on_duty, (CASE WHEN regexp_matches(trim(f[5]), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(f[5]) AS BIGINT) WHEN (CASE WHEN regexp_matches(trim(f[5]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[5]) AS DOUBLE)) THEN TRY_CAST(trim(f[5]) AS DOUBLE) END) >= -9.223372036854775808e18 AND (CASE WHEN regexp_matches(trim(f[5]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[5]) AS DOUBLE)) THEN TRY_CAST(trim(f[5]) AS DOUBLE) END) < 9.223372036854775808e18 THEN trunc((CASE WHEN regexp_matches(trim(f[5]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[5]) AS DOUBLE)) THEN TRY_CAST(trim(f[5]) AS DOUBLE) END))::BIGINT END) AS ts_ms, (CASE WHEN regexp_matches(trim(f[6]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[6]) AS DOUBLE)) THEN TRY_CAST(trim(f[6]) AS DOUBLE) END) AS latitude, (CASE WHEN regexp_matches(trim(f[7]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[7]) AS DOUBLE)) THEN TRY_CAST(trim(f[7]) AS DOUBLE) END) AS longitude,
       (CASE WHEN regexp_matches(trim(f[8]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[8]) AS DOUBLE)) THEN TRY_CAST(trim(f[8]) AS DOUBLE) END) AS speed, len(f)::INT AS n_fields,
       ((CASE WHEN f[2] IS NOT NULL AND trim(f[2]) <> '' AND (CASE WHEN regexp_matches(trim(f[2]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[2]) AS DOUBLE)) THEN TRY_CAST(trim(f[2]) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN f[3] IS NOT NULL AND trim(f[3]) <> '' AND (CASE WHEN regexp_matches(trim(f[3]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[3]) AS DOUBLE)) THEN TRY_CAST(trim(f[3]) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN f[4] IS NOT NULL AND trim(f[4]) <> '' AND (CASE WHEN regexp_matches(trim(f[4]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[4]) AS DOUBLE)) THEN TRY_CAST(trim(f[4]) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN f[5] IS NOT NULL AND trim(f[5]) <> '' AND (CASE WHEN regexp_matches(trim(f[5]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[5]) AS DOUBLE)) THEN TRY_CAST(trim(f[5]) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN f[6] IS NOT NULL AND trim(f[6]) <> '' AND (CASE WHEN regexp_matches(trim(f[6]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[6]) AS DOUBLE)) THEN TRY_CAST(trim(f[6]) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN f[7] IS NOT NULL AND trim(f[7]) <> '' AND (CASE WHEN regexp_matches(trim(f[7]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[7]) AS DOUBLE)) THEN TRY_CAST(trim(f[7]) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN f[8] IS NOT NULL AND trim(f[8]) <> '' AND (CASE WHEN regexp_matches(trim(f[8]), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(f[8]) AS DOUBLE)) THEN TRY_CAST(trim(f[8]) AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END))::INT AS bad_fields
FROM l
