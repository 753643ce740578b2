-- Routed messages: one row per distinct msg_seq of feed, with its route and topic segments.
WITH d AS (
  SELECT msg_seq, any_value(arrived_at) AS arrived_at, any_value(body) AS body
  FROM feed GROUP BY msg_seq
), v AS (
  SELECT *, body IS NOT NULL AND json_valid(body) AS valid FROM d
), e AS (
  SELECT *,
    CASE WHEN valid AND json_type(body, '$.topic') = 'VARCHAR'
         THEN json_extract_string(body, '$.topic') END AS topic,
    CASE WHEN valid AND json_type(body, '$.message') = 'ARRAY'
              AND json_type(body, '$.message[0]') = 'OBJECT'
         THEN CAST(json_extract(body, '$.message[0]') AS VARCHAR) END AS p0
  FROM v
), s AS (
  SELECT *, string_split(regexp_replace(substr(topic, 2), '/+$', ''), '/') AS seg FROM e
), n AS (
  SELECT msg_seq, arrived_at, valid, topic, p0,
    CAST(len(seg) AS INTEGER) AS n, seg[1] AS kind, seg[2] AS project, seg[3] AS thing_type,
    seg[4] AS thing_id, seg[5] AS verb
  FROM s
), r AS (
  SELECT *, CASE
    WHEN NOT valid THEN 'bad_json'
    WHEN topic IS NULL OR n < 3 THEN 'bad_topic'
    WHEN kind = 'state' AND n = 5 AND verb = 'response' THEN 'state_response'
    WHEN kind = 'state' AND n = 5 AND verb = 'request' AND thing_type = '+' THEN 'request_ignored'
    WHEN kind = 'state' AND n = 5 AND verb = 'request' AND thing_id = '+' THEN 'request_type'
    WHEN kind = 'state' AND n = 5 AND verb = 'request' THEN 'request_device'
    WHEN p0 IS NULL THEN 'bad_payload'
    WHEN kind = 'alert' AND n = 4 THEN 'alert'
    WHEN kind = 'state' AND n = 5 AND verb = 'update' AND thing_type <> '+' AND thing_id <> '+'
      THEN 'state_update'
    ELSE 'telemetry' END AS route
  FROM n
)
SELECT msg_seq, arrived_at, route, topic, kind, project, thing_type, thing_id, verb, n,
  CASE WHEN route IN ('alert', 'state_update', 'telemetry') THEN p0 END AS payload
FROM r
