-- Rule-eligible messages paired with each valid rule of their project whose pattern occurs in the topic.
SELECT m.msg_seq, r.rule_id, m.project, m.topic
FROM route_messages m JOIN scan_rules r ON r.project = m.project AND contains(m.topic, r.kafka_topic)
WHERE m.route IN ('alert', 'state_update', 'telemetry') AND r.valid
