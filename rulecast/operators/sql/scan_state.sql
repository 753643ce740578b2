-- Usable stored state per device; the project/type/id form wins over type/id.
WITH docs AS (
  SELECT project,
    CASE len(seg) WHEN 3 THEN seg[2] WHEN 2 THEN seg[1] END AS thing_type,
    CASE len(seg) WHEN 3 THEN seg[3] WHEN 2 THEN seg[2] END AS thing_id,
    CASE WHEN json_valid(state) AND json_type(state) = 'ARRAY' AND json_type(state, '$[0]') = 'OBJECT'
         THEN CAST(json_extract(state, '$[0]') AS VARCHAR) END AS payload,
    epoch_s, len(seg) = 3 AS full_form, doc_id
  FROM (SELECT *, string_split(doc_id, '/') AS seg FROM device_state)
  WHERE len(seg) IN (2, 3)
)
SELECT project, thing_type, thing_id, payload, epoch_s FROM (
  SELECT *, row_number() OVER (PARTITION BY project, thing_type, thing_id
                               ORDER BY full_form DESC, doc_id DESC) AS rk
  FROM docs WHERE payload IS NOT NULL
) WHERE rk = 1
