-- Named segments of every valid envelope's string topic.
WITH e AS (
  SELECT msg_seq, json_extract_string(raw, '$.topic') AS topic FROM source_messages
  WHERE raw IS NOT NULL AND json_valid(raw) AND json_type(raw, '$.topic') = 'VARCHAR'
), s AS (SELECT *, string_split(regexp_replace(substr(topic, 2), '/+$', ''), '/') AS seg FROM e)
SELECT msg_seq, topic, CAST(len(seg) AS INTEGER) AS n, seg[1] AS kind, seg[2] AS project,
  seg[3] AS thing_type, seg[4] AS thing_id, seg[5] AS verb
FROM s
