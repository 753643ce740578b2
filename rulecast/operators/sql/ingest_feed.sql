-- Stored messages: every routed record the engine can use.
SELECT * FROM route_messages WHERE route NOT IN ('bad_json', 'bad_topic', 'bad_payload')
