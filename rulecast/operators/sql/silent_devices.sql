-- Stored devices that no message names.
SELECT s.project, s.thing_type, s.thing_id, s.epoch_s FROM scan_state s
WHERE NOT EXISTS (
  SELECT 1 FROM route_messages r
  WHERE r.thing_id <> '+' AND r.project = s.project AND r.thing_type = s.thing_type AND r.thing_id = s.thing_id)
