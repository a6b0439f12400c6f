-- Per run: distinct, failed, unparsable, usable and short pages, and results received.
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
SELECT run_id, count(*)::BIGINT AS pages, count(*) FILTER (WHERE http_status <> 200)::BIGINT AS failed_pages,
       count(*) FILTER (WHERE http_status = 200 AND NOT usable)::BIGINT AS unparsable_pages,
       count(*) FILTER (WHERE usable)::BIGINT AS usable_pages,
       coalesce(sum(CASE WHEN usable THEN json_array_length(body, '$.results') END), 0)::BIGINT AS results,
       count(*) FILTER (WHERE usable AND json_array_length(body, '$.results') < 100)::BIGINT AS short_pages
FROM c GROUP BY run_id
