-- Size and age of every stored stage version.
WITH versions AS (
  SELECT stage, version, count(*) AS files, coalesce(sum(bytes), 0)::BIGINT AS bytes, max(modified_at) AS written_at
  FROM stage_objects GROUP BY ALL)
SELECT v.*, (epoch_us((SELECT max(modified_at) FROM stage_objects)) - epoch_us(written_at)) / 86400e6 AS age_days,
       CASE WHEN written_at IS NOT NULL
            THEN (SELECT count(*) FROM versions n WHERE n.stage = v.stage AND n.written_at > v.written_at) END AS newer_versions
FROM versions v
