-- Length of the message list and its first element when that is an object.
SELECT msg_seq,
  CASE WHEN json_type(raw, '$.message') = 'ARRAY' THEN CAST(json_array_length(raw, '$.message') AS INTEGER) END AS n_elements,
  CASE WHEN json_type(raw, '$.message') = 'ARRAY' AND json_type(raw, '$.message[0]') = 'OBJECT'
       THEN CAST(json_extract(raw, '$.message[0]') AS VARCHAR) END AS payload,
  coalesce(json_type(raw, '$.message') = 'ARRAY' AND json_type(raw, '$.message[0]') = 'OBJECT', false) AS is_object
FROM source_messages
WHERE raw IS NOT NULL AND json_valid(raw) AND json_type(raw) = 'OBJECT' AND json_type(raw, '$.message') IS NOT NULL
