-- The message each hourly mqtt rule publishes: a JSON string unquoted, any other value as its text.
SELECT time_rule_id, hour, republish_topic AS destination,
  CASE WHEN json_valid(message) AND json_type(message) = 'VARCHAR' THEN json_extract_string(message, '$')
       ELSE message END AS body
FROM scan_time_rules
WHERE action = 'mqtt' AND hour IS NOT NULL AND republish_topic IS NOT NULL AND message IS NOT NULL
