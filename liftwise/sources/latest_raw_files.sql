-- Newest copy of every raw file name, and how many copies were delivered.
WITH RECURSIVE chain(drop_id, depth) AS (
  SELECT drop_id, 0 FROM drops WHERE parent_id IS NULL OR parent_id NOT IN (SELECT drop_id FROM drops)
  UNION ALL
  SELECT d.drop_id, c.depth + 1 FROM drops d JOIN chain c ON d.parent_id = c.drop_id),
depths AS (SELECT drop_id, max(depth) AS depth FROM chain GROUP BY drop_id),
ord AS (SELECT drop_id, committed_at, row_number() OVER (ORDER BY committed_at, depth, drop_id) AS pos
        FROM drops JOIN depths USING (drop_id)),
c AS (SELECT drop_id, file_name, count(*) AS lines FROM raw_lines GROUP BY ALL),
j AS (SELECT c.*, ord.pos, ord.committed_at FROM c JOIN ord USING (drop_id))
SELECT file_name, arg_max(drop_id, pos) AS drop_id, arg_max(committed_at, pos) AS committed_at,
       arg_max(lines, pos)::BIGINT AS lines, count(*)::BIGINT AS copies
FROM j GROUP BY file_name
