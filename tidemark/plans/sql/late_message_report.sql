-- Messages more than 60 s behind the greatest timestamp of lower offsets in their partition.
WITH m AS (
  SELECT DISTINCT "partition", "offset", "timestamp" FROM profile_messages WHERE topic = 'user_profile_stream'
), l AS (
  SELECT *, (epoch_us(max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us("timestamp")) / 1e6 AS lateness_s
  FROM m
)
SELECT "partition", "offset", "timestamp", lateness_s FROM l WHERE lateness_s > 60
