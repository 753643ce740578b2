-- One stored-state document per accepted state update.
SELECT msg_seq, project || '/' || thing_type || '/' || thing_id AS doc_id, project, thing_type, thing_id,
  CAST(floor(epoch_us(arrived_at) / 1000000) AS BIGINT) AS epoch_s, '[' || payload || ']' AS state
FROM route_messages WHERE route = 'state_update'
