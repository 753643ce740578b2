-- Stored values extracted by JSON path: first state element, time-rule message (strings unquoted).
SELECT 'state' AS kind, doc_id AS id,
  CASE WHEN json_valid(state) AND json_type(state) = 'ARRAY' THEN CAST(json_extract(state, '$[0]') AS VARCHAR) END AS value
FROM device_state
UNION ALL
SELECT 'time_rule' AS kind, CAST(time_rule_id AS VARCHAR) AS id,
  CASE WHEN message IS NULL OR NOT json_valid(message) THEN NULL
       WHEN json_type(message) = 'VARCHAR' THEN json_extract_string(message, '$')
       WHEN json_type(message) = 'NULL' THEN NULL
       ELSE message END AS value
FROM time_rules
