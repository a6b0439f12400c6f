-- Offset coverage per topic partition.
WITH o AS (
  SELECT topic, "partition", "offset", count(*) AS copies, max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS nul,
         min("timestamp") AS a, max("timestamp") AS b
  FROM profile_messages GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(*)::BIGINT AS messages,
       (max("offset") - min("offset") + 1 - count(*))::BIGINT AS missing_offsets,
       sum(copies - 1)::BIGINT AS repeated_rows, sum(nul)::BIGINT AS null_values,
       min(a) AS first_ts, max(b) AS last_ts
FROM o GROUP BY topic, "partition"
