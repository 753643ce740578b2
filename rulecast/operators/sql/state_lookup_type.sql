-- Each type-wide request answered once per device of the type with state as of the request.
WITH req AS (
  SELECT msg_seq, arrived_at, project, thing_type FROM route_messages WHERE route = 'request_type'
), upd AS (
  SELECT msg_seq, arrived_at, project, thing_type, thing_id, payload FROM route_messages WHERE route = 'state_update'
), dev AS (
  SELECT project, thing_type, thing_id FROM scan_state
  UNION SELECT project, thing_type, thing_id FROM upd
), pairs AS (
  SELECT r.msg_seq, r.arrived_at, d.* FROM req r JOIN dev d USING (project, thing_type)
), hit AS (
  SELECT p.msg_seq, p.project, p.thing_type, p.thing_id,
    arg_max(u.payload, (u.arrived_at, u.msg_seq)) AS payload
  FROM pairs p JOIN upd u USING (project, thing_type, thing_id)
  WHERE (u.arrived_at, u.msg_seq) < (p.arrived_at, p.msg_seq)
  GROUP BY ALL
)
SELECT p.msg_seq,
  '$state/' || p.project || '/' || p.thing_type || '/' || p.thing_id || '/response' AS destination,
  coalesce(h.payload, s.payload) AS body
FROM pairs p
LEFT JOIN hit h USING (msg_seq, project, thing_type, thing_id)
LEFT JOIN scan_state s USING (project, thing_type, thing_id)
WHERE coalesce(h.payload, s.payload) IS NOT NULL
