-- State requests the engine answers.
SELECT msg_seq, arrived_at, route, project, thing_type, thing_id
FROM route_messages WHERE route IN ('request_device', 'request_type')
