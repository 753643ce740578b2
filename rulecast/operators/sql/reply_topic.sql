-- The reply topic of every device holding state at the end of the feed.
SELECT project, thing_type, thing_id,
  '$state/' || project || '/' || thing_type || '/' || thing_id || '/response' AS topic
FROM (SELECT project, thing_type, thing_id FROM scan_state
      UNION SELECT project, thing_type, thing_id FROM latest_state)
