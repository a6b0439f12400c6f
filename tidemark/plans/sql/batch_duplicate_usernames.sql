-- Per run: usernames held by two or more valid records.
WITH p AS (
  SELECT page_id, any_value(run_id) AS run_id, any_value(requested_at) AS requested_at, any_value(url) AS url,
         any_value(http_status) AS http_status,
         CASE WHEN json_valid(any_value(body)) THEN any_value(body) END AS body
  FROM api_pages GROUP BY page_id
), c AS (
  SELECT *, CASE WHEN http_status = 200 AND body IS NOT NULL
                 THEN json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.results') = 'ARRAY', false)
                 ELSE false END AS usable
  FROM p
), r AS (
  SELECT page_id, run_id, from_json(json_extract(body, '$.results'), '["JSON"]') AS l FROM c WHERE usable
), e AS (
  SELECT page_id, run_id, (generate_subscripts(l, 1) - 1)::INTEGER AS result_index, unnest(l) AS elem FROM r
), x AS (
  SELECT page_id, run_id, result_index, elem,
         json_type(elem, '$.name.first') AS t_first_name, json_extract_string(elem, '$.name.first') AS s_first_name,
         json_type(elem, '$.name.last') AS t_last_name, json_extract_string(elem, '$.name.last') AS s_last_name,
         json_type(elem, '$.gender') AS t_gender, json_extract_string(elem, '$.gender') AS s_gender,
         json_type(elem, '$.location.postcode') AS t_post_code, json_extract_string(elem, '$.location.postcode') AS s_post_code,
         json_type(elem, '$.email') AS t_email, json_extract_string(elem, '$.email') AS s_email,
         json_type(elem, '$.login.username') AS t_username, json_extract_string(elem, '$.login.username') AS s_username,
         json_type(elem, '$.dob.date') AS t_dob, json_extract_string(elem, '$.dob.date') AS s_dob,
         json_type(elem, '$.registered.date') AS t_registered_date, json_extract_string(elem, '$.registered.date') AS s_registered_date,
         json_type(elem, '$.phone') AS t_phone, json_extract_string(elem, '$.phone') AS s_phone,
         json_type(elem, '$.picture.medium') AS t_picture, json_extract_string(elem, '$.picture.medium') AS s_picture,
         json_extract_string(elem, '$.location.street.number') AS s_number,
         json_extract_string(elem, '$.location.street.name') AS s_street,
         json_extract_string(elem, '$.location.city') AS s_city,
         json_extract_string(elem, '$.location.state') AS s_state,
         json_extract_string(elem, '$.location.country') AS s_country
  FROM e
), f AS (
  SELECT *, s_number || ' ' || s_street || ', ' || s_city || ', ' || s_state || ', ' || s_country AS address FROM x
), j AS (
  SELECT *,
    NOT ((t_username IS NULL OR t_username = 'NULL' OR (t_username = 'VARCHAR' AND s_username = '') OR (t_username IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_username AS DOUBLE) = 0) OR (t_username = 'BOOLEAN' AND s_username = 'false') OR (t_username = 'ARRAY' AND json_array_length(elem, '$.login.username') = 0) OR (t_username = 'OBJECT' AND s_username = '{}')) OR (t_email IS NULL OR t_email = 'NULL' OR (t_email = 'VARCHAR' AND s_email = '') OR (t_email IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_email AS DOUBLE) = 0) OR (t_email = 'BOOLEAN' AND s_email = 'false') OR (t_email = 'ARRAY' AND json_array_length(elem, '$.email') = 0) OR (t_email = 'OBJECT' AND s_email = '{}')) OR (t_first_name IS NULL OR t_first_name = 'NULL' OR (t_first_name = 'VARCHAR' AND s_first_name = '') OR (t_first_name IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_first_name AS DOUBLE) = 0) OR (t_first_name = 'BOOLEAN' AND s_first_name = 'false') OR (t_first_name = 'ARRAY' AND json_array_length(elem, '$.name.first') = 0) OR (t_first_name = 'OBJECT' AND s_first_name = '{}')) OR (t_last_name IS NULL OR t_last_name = 'NULL' OR (t_last_name = 'VARCHAR' AND s_last_name = '') OR (t_last_name IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_last_name AS DOUBLE) = 0) OR (t_last_name = 'BOOLEAN' AND s_last_name = 'false') OR (t_last_name = 'ARRAY' AND json_array_length(elem, '$.name.last') = 0) OR (t_last_name = 'OBJECT' AND s_last_name = '{}')) OR (t_registered_date IS NULL OR t_registered_date = 'NULL' OR (t_registered_date = 'VARCHAR' AND s_registered_date = '') OR (t_registered_date IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(s_registered_date AS DOUBLE) = 0) OR (t_registered_date = 'BOOLEAN' AND s_registered_date = 'false') OR (t_registered_date = 'ARRAY' AND json_array_length(elem, '$.registered.date') = 0) OR (t_registered_date = 'OBJECT' AND s_registered_date = '{}'))) AS required_fields,
    coalesce(t_email = 'VARCHAR' AND regexp_full_match(s_email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'), false) AS email_format,
    coalesce(t_registered_date = 'VARCHAR' AND regexp_full_match(s_registered_date,
      '(?s)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}.[0-9]{3}Z'), false) AS date_format,
    true AS username_unique,
    list_filter([CASE WHEN NOT coalesce(t_first_name = 'VARCHAR', false) THEN 'first_name' END, CASE WHEN NOT coalesce(t_last_name = 'VARCHAR', false) THEN 'last_name' END, CASE WHEN NOT coalesce(t_gender = 'VARCHAR', false) THEN 'gender' END, CASE WHEN NOT (address IS NOT NULL) THEN 'address' END, CASE WHEN NOT coalesce(t_post_code IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN'), false) THEN 'post_code' END, CASE WHEN NOT coalesce(t_email = 'VARCHAR', false) THEN 'email' END, CASE WHEN NOT coalesce(t_username = 'VARCHAR', false) THEN 'username' END, CASE WHEN NOT coalesce(t_dob = 'VARCHAR', false) THEN 'dob' END, CASE WHEN NOT coalesce(t_registered_date = 'VARCHAR', false) THEN 'registered_date' END, CASE WHEN NOT coalesce(t_phone = 'VARCHAR', false) THEN 'phone' END, CASE WHEN NOT coalesce(t_picture = 'VARCHAR', false) THEN 'picture' END], lambda x: x IS NOT NULL) AS bad_types,
    coalesce(t_gender = 'VARCHAR' AND s_gender IN ('male', 'female', 'other'), false) AS gender_ok,
    NOT coalesce(t_username = 'VARCHAR' AND (length(s_username) < 3 OR length(s_username) > 30), false) AS length_ok
  FROM f
), k AS (
  SELECT *, len(bad_types) = 0 AS valid_data_types, gender_ok AND length_ok AS valid_constraints FROM j
), w AS (
  SELECT *, required_fields AND email_format AND date_format AND username_unique AND valid_data_types
            AND valid_constraints AS is_valid FROM k
)
SELECT run_id, s_username AS username, count(*)::BIGINT AS records FROM w
WHERE is_valid AND s_username IS NOT NULL GROUP BY run_id, s_username HAVING count(*) >= 2
