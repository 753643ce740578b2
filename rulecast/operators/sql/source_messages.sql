-- One row per broker record: redelivered copies (same msg_seq) collapse to one.
SELECT msg_seq, any_value(src_partition) AS src_partition, any_value(src_offset) AS src_offset,
  any_value(arrived_at) AS arrived_at, any_value(body) AS raw
FROM feed GROUP BY msg_seq
