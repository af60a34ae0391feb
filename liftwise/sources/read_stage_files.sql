-- Readings of the delivered forklift files; each file's first line that isn't blank names its fields.
WITH lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line FROM stage_files
  WHERE file_name LIKE '%\_forklift.csv' ESCAPE '\' AND regexp_replace(line, '\r$', '') <> ''),
split AS (
  SELECT *, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda x: CASE WHEN x LIKE '"%"' AND length(x) > 1 THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM lines),
heads AS (SELECT file_name, min(line_no) AS top, arg_min(f, line_no) AS names FROM split GROUP BY file_name),
picked AS (
  SELECT file_name, line_no, list_transform(['FFFID', 'Height', 'Load', 'OnDuty', 'Timestamp', 'Latitude', 'Longitude', 'Speed'],
    lambda n: CASE WHEN list_contains(names, n) THEN f[list_position(names, n)] END) AS v
  FROM split JOIN heads USING (file_name) WHERE line_no > top),
numbers AS (
  SELECT *, list_transform(v, lambda x: CASE WHEN regexp_matches(trim(x), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(x) AS DOUBLE)) THEN TRY_CAST(trim(x) AS DOUBLE) END) AS d FROM picked)
SELECT file_name[:-14] AS machine, line_no AS seq, nullif(v[1], '') AS fffid, d[2] AS height, d[3] AS load, d[4] AS on_duty,
       CASE WHEN regexp_matches(trim(v[5]), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(v[5]) AS BIGINT)
            WHEN abs(d[5]) < 9.2e18 THEN trunc(d[5])::BIGINT END AS ts_ms,
       d[6] AS latitude, d[7] AS longitude, d[8] AS speed
FROM numbers
