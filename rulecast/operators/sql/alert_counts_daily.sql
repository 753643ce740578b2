-- Alerts per project, device and UTC day.
SELECT project, device_name, CAST(arrived_at AS DATE) AS day, count(*) AS alerts
FROM alert_records GROUP BY ALL
