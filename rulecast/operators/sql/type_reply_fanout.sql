-- Replies per type-wide request, zero included.
SELECT r.msg_seq, r.project, r.thing_type, count(l.msg_seq) AS replies
FROM route_messages r LEFT JOIN state_lookup_type l ON l.msg_seq = r.msg_seq
WHERE r.route = 'request_type' GROUP BY ALL
