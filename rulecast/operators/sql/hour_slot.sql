-- Local hour (Asia/Kolkata, UTC+05:30 all year) of each record's arrival, and its word.
WITH h AS (
  SELECT msg_seq, CAST(floor((epoch_us(arrived_at) / 1000000 + 19800) / 3600) AS BIGINT) % 24 AS hour
  FROM source_messages
)
SELECT msg_seq, CAST(hour AS INTEGER) AS hour,
  ['zero', 'one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine', 'ten',
   'eleven', 'twelve', 'thirteen', 'fourteen', 'fifteen', 'sixteen', 'seventeen', 'eighteen',
   'nineteen', 'twenty', 'twentyone', 'twentytwo', 'twentythree'][hour + 1] AS word
FROM h
