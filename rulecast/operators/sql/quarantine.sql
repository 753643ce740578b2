-- Records the engine cannot use, with the route that rejected them.
SELECT r.msg_seq, r.arrived_at, s.raw AS body, r.route AS reason
FROM route_messages r JOIN source_messages s ON s.msg_seq = r.msg_seq
WHERE r.route IN ('bad_json', 'bad_topic', 'bad_payload')
