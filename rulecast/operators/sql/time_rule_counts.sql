-- Hourly rules, and those that publish, per hour of the day.
SELECT CAST(h.hour AS INTEGER) AS hour, count(t.time_rule_id) AS rules,
  count(*) FILTER (WHERE t.action = 'mqtt' AND t.republish_topic IS NOT NULL AND t.message IS NOT NULL) AS publishing
FROM (SELECT range AS hour FROM range(24)) h LEFT JOIN scan_time_rules t ON t.hour = h.hour
GROUP BY h.hour
