-- Each profile-topic message once with its position and raw value.
SELECT "partition", "offset", any_value("timestamp") AS "timestamp", any_value(value) AS value
FROM profile_messages WHERE topic = 'user_profile_stream' GROUP BY "partition", "offset"
