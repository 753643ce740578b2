-- Stored rules, valid when pattern, query and action are present.
SELECT rule_id, project, kafka_topic, query, action, payload_schema,
  kafka_topic IS NOT NULL AND query IS NOT NULL AND action IS NOT NULL AS valid
FROM message_rules
