-- Positions kept: the lowest offset of each identical non-null payload per topic partition, and every null payload.
WITH p AS (SELECT DISTINCT topic, "partition", "offset", value FROM profile_messages)
SELECT topic, "partition", min("offset") AS "offset" FROM p WHERE value IS NOT NULL GROUP BY topic, "partition", value
UNION ALL
SELECT topic, "partition", "offset" FROM p WHERE value IS NULL
