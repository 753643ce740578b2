-- Messages that message rules may see.
SELECT msg_seq, arrived_at, route, project, topic, payload
FROM route_messages WHERE route IN ('alert', 'state_update', 'telemetry')
