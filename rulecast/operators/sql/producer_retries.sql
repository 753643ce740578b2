-- Messages repeating an earlier message's exact body within 60 seconds, with the earliest such original.
WITH b AS (SELECT msg_seq, arrived_at, raw FROM source_messages WHERE raw IS NOT NULL AND raw <> '')
SELECT msg_seq, original_seq, gap_s FROM (
  SELECT m.msg_seq, o.msg_seq AS original_seq,
    (epoch_us(m.arrived_at) - epoch_us(o.arrived_at)) / 1000000.0 AS gap_s,
    row_number() OVER (PARTITION BY m.msg_seq ORDER BY o.arrived_at, o.msg_seq) AS rk
  FROM b m JOIN b o ON m.raw = o.raw AND (o.arrived_at, o.msg_seq) < (m.arrived_at, m.msg_seq)
    AND o.arrived_at >= m.arrived_at - INTERVAL 60 SECOND
) WHERE rk = 1
