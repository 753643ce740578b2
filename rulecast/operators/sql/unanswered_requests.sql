-- Single-device requests that found no state, and whether state came later.
SELECT r.msg_seq, r.project, r.thing_type, r.thing_id,
  EXISTS (SELECT 1 FROM route_messages u
          WHERE u.route = 'state_update' AND u.project = r.project AND u.thing_type = r.thing_type
            AND u.thing_id = r.thing_id AND (u.arrived_at, u.msg_seq) > (r.arrived_at, r.msg_seq)) AS later_state
FROM route_messages r
WHERE r.route = 'request_device' AND r.msg_seq NOT IN (SELECT msg_seq FROM state_lookup_device)
