-- Last state update per device in (arrived_at, msg_seq) order.
SELECT project, thing_type, thing_id,
  arg_max(payload, (arrived_at, msg_seq)) AS payload,
  arg_max(msg_seq, (arrived_at, msg_seq)) AS msg_seq,
  max(arrived_at) AS arrived_at, count(*) AS updates
FROM route_messages WHERE route = 'state_update'
GROUP BY project, thing_type, thing_id
