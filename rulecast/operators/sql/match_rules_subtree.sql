-- Pairs where the topic equals the pattern or lies below it.
SELECT m.msg_seq, r.rule_id, m.project, m.topic
FROM route_messages m JOIN scan_rules r ON r.project = m.project
  AND (m.topic = r.kafka_topic OR (length(r.kafka_topic) > 0 AND starts_with(m.topic, r.kafka_topic || '/')))
WHERE m.route IN ('alert', 'state_update', 'telemetry') AND r.valid
