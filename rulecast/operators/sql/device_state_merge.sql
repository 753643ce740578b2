-- Next snapshot: the feed's last update replaces a device's stored state whole.
SELECT coalesce(l.project, s.project) AS project, coalesce(l.thing_type, s.thing_type) AS thing_type,
  coalesce(l.thing_id, s.thing_id) AS thing_id,
  CASE WHEN l.msg_seq IS NOT NULL THEN l.payload ELSE s.payload END AS payload,
  CASE WHEN l.msg_seq IS NOT NULL THEN CAST(floor(epoch_us(l.arrived_at) / 1000000) AS BIGINT) ELSE s.epoch_s END AS epoch_s,
  l.msg_seq
FROM scan_state s FULL JOIN latest_state l
  ON s.project = l.project AND s.thing_type = l.thing_type AND s.thing_id = l.thing_id
