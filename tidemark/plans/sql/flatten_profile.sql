-- The 11 flat text columns of every API result.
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
)
SELECT page_id, result_index, s_first_name AS first_name, s_last_name AS last_name, s_gender AS gender, address, s_post_code AS post_code, s_email AS email, s_username AS username, s_dob AS dob, s_registered_date AS registered_date, s_phone AS phone, s_picture AS picture FROM f
