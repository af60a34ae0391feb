-- What the newest main-branch drop changes in the labelled stage, against its parent.
WITH RECURSIVE chain(drop_id, depth) AS (
  SELECT drop_id, 0 FROM drops WHERE parent_id IS NULL OR parent_id NOT IN (SELECT drop_id FROM drops)
  UNION ALL
  SELECT d.drop_id, c.depth + 1 FROM drops d JOIN chain c ON d.parent_id = c.drop_id),
depths AS (SELECT drop_id, max(depth) AS depth FROM chain GROUP BY drop_id),
ord AS (SELECT drop_id, row_number() OVER (ORDER BY committed_at, depth, drop_id) AS pos FROM drops JOIN depths USING (drop_id)),
head AS (SELECT arg_max(drop_id, pos) AS d FROM ord JOIN drops USING (drop_id) WHERE branch = 'main'),
up(later, id) AS (
  SELECT true, d FROM head
  UNION ALL SELECT false, parent_id FROM drops JOIN head ON drop_id = d WHERE parent_id IS NOT NULL
  UNION ALL SELECT later, x.parent_id FROM drops x JOIN up ON x.drop_id = up.id WHERE x.parent_id IS NOT NULL),
visible AS (SELECT DISTINCT later, id AS drop_id FROM up),
newest AS (
  SELECT later, file_name, arg_max(drop_id, pos) AS drop_id
  FROM (SELECT DISTINCT drop_id, file_name FROM raw_lines WHERE file_name LIKE '%.csv') JOIN visible USING (drop_id) JOIN ord USING (drop_id)
  GROUP BY ALL),
parsed AS (
  SELECT later, file_name[:-5] AS machine, line_no, string_split(regexp_replace(line, '\r$', ''), ';') AS f
  FROM raw_lines JOIN newest USING (drop_id, file_name) WHERE regexp_replace(line, '\r$', '') <> ''),
numbers AS (
  SELECT later, machine, line_no, f[5] AS t, list_transform(f, lambda x: CASE WHEN regexp_matches(trim(x), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(x) AS DOUBLE)) THEN TRY_CAST(trim(x) AS DOUBLE) END) AS d FROM parsed),
typed AS (
  SELECT later, machine, line_no, d[2] AS height, d[3] AS load, d[4] AS on_duty, d[8] AS speed,
         CASE WHEN regexp_matches(trim(t), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(t) AS BIGINT)
              WHEN abs(d[5]) < 9.2e18 THEN trunc(d[5])::BIGINT END AS ts_ms
  FROM numbers),
kept AS (
  SELECT * FROM typed
  QUALIFY NOT coalesce(on_duty = 0 AND lag(on_duty) OVER (PARTITION BY later, machine ORDER BY ts_ms NULLS LAST, line_no) = 0, false)),
classes AS (
  SELECT machine, max(vt) FILTER (WHERE NOT later) AS vehicle_type_before, max(vt) FILTER (WHERE later) AS vehicle_type_after
  FROM (SELECT later, machine, CASE WHEN bool_or(coalesce(height, 0) <> 0) THEN 'forklift' ELSE 'truck' END AS vt FROM kept GROUP BY ALL)
  GROUP BY machine),
counts AS (
  SELECT machine, count(*) FILTER (WHERE NOT later) AS p, count(*) FILTER (WHERE later) AS q
  FROM kept GROUP BY machine, ts_ms, height, load, on_duty, speed),
sums AS (
  SELECT machine, sum(p)::BIGINT AS rows_before, sum(q)::BIGINT AS rows_after,
         sum(greatest(q - p, 0))::BIGINT AS rows_added, sum(greatest(p - q, 0))::BIGINT AS rows_removed
  FROM counts GROUP BY machine)
SELECT machine, CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed'
                     WHEN rows_added + rows_removed = 0 AND vehicle_type_before = vehicle_type_after THEN 'same'
                     ELSE 'changed' END AS change,
       rows_before, rows_after, rows_added, rows_removed, vehicle_type_before, vehicle_type_after
FROM sums JOIN classes USING (machine)
