-- All state replies: single-device lookups, type-wide lookups and echoes.
SELECT msg_seq, 'device' AS kind, destination, body FROM state_lookup_device
UNION ALL SELECT msg_seq, 'type' AS kind, destination, body FROM state_lookup_type
UNION ALL SELECT msg_seq, 'echo' AS kind, destination, body FROM state_echo
