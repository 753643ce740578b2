-- Rows, distinct records, copies and the largest copy count per broker partition.
WITH per AS (SELECT src_partition, msg_seq, count(*) AS c FROM feed GROUP BY ALL)
SELECT src_partition, CAST(sum(c) AS BIGINT) AS rows, count(*) AS records,
  CAST(sum(c) - count(*) AS BIGINT) AS copies, max(c) AS max_copies
FROM per GROUP BY src_partition
