-- Each distinct page fetch: usable or not, result count, requested count from the URL.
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
)
SELECT page_id, run_id, requested_at, http_status, usable,
       CASE WHEN usable THEN json_array_length(body, '$.results')::INTEGER END AS result_count,
       CASE WHEN regexp_full_match(regexp_extract(url, '[?&]results=([^&#]*)', 1), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_extract(url, '[?&]results=([^&#]*)', 1) AS INTEGER) END AS requested_count
FROM c
