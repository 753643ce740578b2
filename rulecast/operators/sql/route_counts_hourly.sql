-- Distinct messages per route and UTC hour of arrival.
SELECT date_trunc('hour', arrived_at) AS hour_start, route, count(*) AS messages
FROM route_messages GROUP BY ALL
