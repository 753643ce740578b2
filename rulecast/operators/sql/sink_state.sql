-- The merged state as stored documents.
SELECT project || '/' || thing_type || '/' || thing_id AS doc_id, project, thing_type, epoch_s,
  '[' || payload || ']' AS state
FROM device_state_merge
