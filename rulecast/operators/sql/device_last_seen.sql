-- Per device key: messages, last arrival and the route of the last message.
SELECT project, thing_type, thing_id, count(*) AS messages, max(arrived_at) AS last_seen,
  arg_max(route, (arrived_at, msg_seq)) AS last_route
FROM route_messages WHERE thing_id IS NOT NULL AND thing_id <> '+'
GROUP BY project, thing_type, thing_id
