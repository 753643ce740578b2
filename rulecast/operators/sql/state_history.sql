-- Every state version per device: the stored one as version 0, then each update in message order.
WITH v AS (
  SELECT project, thing_type, thing_id, 0 AS version, payload, to_timestamp(epoch_s) AS valid_from,
    CAST(NULL AS BIGINT) AS msg_seq
  FROM scan_state
  UNION ALL
  SELECT project, thing_type, thing_id,
    row_number() OVER (PARTITION BY project, thing_type, thing_id ORDER BY arrived_at, msg_seq) AS version,
    payload, arrived_at AS valid_from, msg_seq
  FROM route_messages WHERE route = 'state_update'
)
SELECT project, thing_type, thing_id, CAST(version AS INTEGER) AS version, payload, valid_from,
  lead(valid_from) OVER (PARTITION BY project, thing_type, thing_id ORDER BY version) AS valid_to, msg_seq
FROM v
