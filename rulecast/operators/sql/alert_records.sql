-- One alert log record per alert message.
SELECT project, msg_seq, arrived_at, thing_type || '/' || thing_id AS device_name, [payload] AS message
FROM route_messages WHERE route = 'alert'
