-- The ten busiest device keys and their share of device traffic.
WITH c AS (
  SELECT project, thing_type, thing_id, count(*) AS messages
  FROM route_messages WHERE thing_id IS NOT NULL AND thing_id <> '+' GROUP BY ALL
), t AS (SELECT sum(messages) AS total FROM c)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY messages DESC, project, thing_type, thing_id) AS INTEGER) AS rank,
    project, thing_type, thing_id, messages, messages / total AS share
  FROM c, t
) WHERE rank <= 10
