-- The alert log: one record per alert message.
SELECT project, msg_seq, arrived_at, device_name, message FROM alert_records
