-- Records whose body is one valid JSON value.
SELECT msg_seq, raw AS body FROM source_messages WHERE raw IS NOT NULL AND json_valid(raw)
