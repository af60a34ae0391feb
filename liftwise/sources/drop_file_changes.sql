-- Files each drop added or replaced, with line counts before and after.
WITH RECURSIVE chain(drop_id, depth) AS (
  SELECT drop_id, 0 FROM drops WHERE parent_id IS NULL OR parent_id NOT IN (SELECT drop_id FROM drops)
  UNION ALL
  SELECT d.drop_id, c.depth + 1 FROM drops d JOIN chain c ON d.parent_id = c.drop_id),
depths AS (SELECT drop_id, max(depth) AS depth FROM chain GROUP BY drop_id),
ord AS (SELECT drop_id, committed_at, row_number() OVER (ORDER BY committed_at, depth, drop_id) AS pos
        FROM drops JOIN depths USING (drop_id)),
c AS (SELECT drop_id, file_name, count(*) AS lines FROM raw_lines GROUP BY ALL),
j AS (SELECT c.*, ord.pos FROM c JOIN ord USING (drop_id))
SELECT drop_id, file_name,
       CASE WHEN lag(drop_id) OVER w IS NULL THEN 'added' ELSE 'replaced' END AS change,
       lag(drop_id) OVER w AS previous_drop_id, lines::BIGINT AS lines, (lag(lines) OVER w)::BIGINT AS previous_lines
FROM j WINDOW w AS (PARTITION BY file_name ORDER BY pos)
