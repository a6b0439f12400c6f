-- Each profile-topic message decoded to 11 text columns, with corrupt.
WITH m AS (
  SELECT "partition", "offset", any_value(value) AS value, any_value("timestamp") AS "timestamp"
  FROM profile_messages WHERE topic = 'user_profile_stream' GROUP BY "partition", "offset"
), t AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS txt FROM m
), c AS (
  SELECT *, CASE WHEN txt IS NULL OR txt = '' OR NOT json_valid(txt) THEN true
                 ELSE json_type(txt) <> 'OBJECT' END AS corrupt
  FROM t
), d AS (
  SELECT "partition", "offset", "timestamp", corrupt,
         CASE WHEN NOT corrupt THEN json_extract_string(txt, '$.first_name') END AS first_name,
         CASE WHEN NOT corrupt THEN json_extract_string(txt, '$.last_name') END AS last_name,
         CASE WHEN NOT corrupt THEN json_extract_string(txt, '$.gender') END AS gender,
         CASE WHEN NOT corrupt THEN json_extract_string(txt, '$.address') END AS address,
         CASE WHEN NOT corrupt THEN json_extract_string(txt, '$.post_code') END AS post_code,
         CASE WHEN NOT corrupt THEN json_extract_string(txt, '$.email') END AS email,
         CASE WHEN NOT corrupt THEN json_extract_string(txt, '$.username') END AS username,
         CASE WHEN NOT corrupt THEN json_extract_string(txt, '$.dob') END AS dob,
         CASE WHEN NOT corrupt THEN json_extract_string(txt, '$.registered_date') END AS registered_date,
         CASE WHEN NOT corrupt THEN json_extract_string(txt, '$.phone') END AS phone,
         CASE WHEN NOT corrupt THEN json_extract_string(txt, '$.picture') END AS picture
  FROM c
), g AS (
  SELECT *,
    (coalesce(username, '') <> '' AND coalesce(email, '') <> '' AND coalesce(first_name, '') <> ''
     AND coalesce(last_name, '') <> '' AND coalesce(registered_date, '') <> '') AS required_ok,
    (coalesce(email, '') = '' OR regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')) AS email_ok,
    (coalesce(registered_date, '') = ''
     OR regexp_full_match(registered_date, '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}.[0-9]{3}Z')) AS date_ok,
    (coalesce(gender, '') = '' OR gender IN ('male', 'female', 'other')) AS gender_ok,
    (coalesce(username, '') = '' OR length(username) BETWEEN 3 AND 30) AS length_ok,
    ((username IS NULL OR username = '')::INT + (email IS NULL OR email = '')::INT
     + (first_name IS NULL OR first_name = '')::INT + (last_name IS NULL OR last_name = '')::INT
     + (registered_date IS NULL OR registered_date = '')::INT) AS blank_required
  FROM d
), v AS (
  SELECT *, required_ok AND email_ok AND date_ok AND gender_ok AND length_ok AS is_valid FROM g
)
SELECT "partition", "offset", first_name, last_name, gender, address, post_code, email, username, dob, registered_date, phone, picture, corrupt FROM d
