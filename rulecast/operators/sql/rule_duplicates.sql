-- Rules saved more than once: each twin but the smallest id, with that id.
SELECT rule_id, same_as FROM (
  SELECT rule_id, min(rule_id) OVER (PARTITION BY project, kafka_topic, query, action, payload_schema, params) AS same_as
  FROM message_rules
) WHERE rule_id <> same_as
