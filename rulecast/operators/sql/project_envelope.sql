-- Topic (when a JSON string) and the JSON text of "message" of every valid envelope.
SELECT msg_seq,
  CASE WHEN json_type(raw, '$.topic') = 'VARCHAR' THEN json_extract_string(raw, '$.topic') END AS topic,
  CAST(json_extract(raw, '$.message') AS VARCHAR) AS message
FROM source_messages WHERE raw IS NOT NULL AND json_valid(raw)
