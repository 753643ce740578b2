-- The rule set after the edit log: the last edit of a rule decides whether it lives and what it holds.
WITH last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY edited_at DESC, edit_id DESC) AS rk FROM rule_edits
  ) WHERE rk = 1
)
SELECT coalesce(l.rule_id, m.rule_id) AS rule_id,
  CASE WHEN l.rule_id IS NULL THEN m.project ELSE l.project END AS project,
  CASE WHEN l.rule_id IS NULL THEN m.kafka_topic ELSE l.kafka_topic END AS kafka_topic,
  CASE WHEN l.rule_id IS NULL THEN m.query ELSE l.query END AS query,
  CASE WHEN l.rule_id IS NULL THEN m.action ELSE l.action END AS action,
  CASE WHEN l.rule_id IS NULL THEN m.payload_schema ELSE l.payload_schema END AS payload_schema,
  CASE WHEN l.rule_id IS NULL THEN m.params ELSE l.params END AS params,
  l.edit_id
FROM message_rules m FULL JOIN last l ON m.rule_id = l.rule_id
WHERE l.rule_id IS NULL OR l.op = 'upsert'
