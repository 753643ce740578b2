-- Each single-device request answered with the device's state as of the request.
WITH req AS (
  SELECT msg_seq, arrived_at, project, thing_type, thing_id FROM route_messages WHERE route = 'request_device'
), upd AS (
  SELECT msg_seq, arrived_at, project, thing_type, thing_id, payload FROM route_messages WHERE route = 'state_update'
), hit AS (
  SELECT r.msg_seq, r.project, r.thing_type, r.thing_id,
    arg_max(u.payload, (u.arrived_at, u.msg_seq)) AS payload,
    arg_max(u.msg_seq, (u.arrived_at, u.msg_seq)) AS source_seq
  FROM req r JOIN upd u USING (project, thing_type, thing_id)
  WHERE (u.arrived_at, u.msg_seq) < (r.arrived_at, r.msg_seq)
  GROUP BY ALL
)
SELECT r.msg_seq,
  '$state/' || r.project || '/' || r.thing_type || '/' || r.thing_id || '/response' AS destination,
  coalesce(h.payload, s.payload) AS body, h.source_seq
FROM req r
LEFT JOIN hit h USING (msg_seq)
LEFT JOIN scan_state s ON s.project = r.project AND s.thing_type = r.thing_type AND s.thing_id = r.thing_id
WHERE coalesce(h.payload, s.payload) IS NOT NULL
