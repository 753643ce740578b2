-- Each project's daily messages, devices, alerts, updates and requests.
SELECT project, CAST(arrived_at AS DATE) AS day, count(*) AS messages,
  count(DISTINCT CASE WHEN thing_id IS NOT NULL AND thing_id <> '+' THEN thing_type || chr(1) || thing_id END) AS devices,
  count(*) FILTER (WHERE route = 'alert') AS alerts,
  count(*) FILTER (WHERE route = 'state_update') AS updates,
  count(*) FILTER (WHERE route IN ('request_device', 'request_type')) AS requests
FROM route_messages WHERE project IS NOT NULL GROUP BY ALL
