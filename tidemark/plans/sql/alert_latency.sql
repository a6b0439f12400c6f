-- Latency above 100 ms held for 60 s: run ticks with state and run start.
WITH s AS (
  SELECT instance, value, ts, labels['request'] AS detail,
         array_to_string(list_transform(list_sort(map_keys(labels)),
           lambda k: k || '=' || coalesce(labels[k], '')), ',') AS labels_text,
         (epoch_us(ts) // 10000000) * 10 AS tick_s
  FROM metric_samples WHERE NOT (isnan(value) OR lower(value::VARCHAR) LIKE '%nan%') AND metric = 'kafka_request_latency_ms'
), tv AS (
  SELECT * FROM s
  QUALIFY row_number() OVER (PARTITION BY instance, labels_text, tick_s ORDER BY ts DESC, value DESC) = 1
), c AS (
  SELECT *, tick_s // 10 - row_number() OVER (PARTITION BY instance, labels_text ORDER BY tick_s) AS island
  FROM tv WHERE value > 100
), r AS (
  SELECT *, min(tick_s) OVER (PARTITION BY instance, labels_text, island) AS since FROM c
)
SELECT to_timestamp(r.tick_s) AS tick, r.instance, t.service, r.detail, r.value,
       CASE WHEN r.tick_s - r.since >= 60 THEN 'firing' ELSE 'pending' END AS state,
       to_timestamp(r.since) AS active_since
FROM r LEFT JOIN scrape_targets t ON r.instance = t.instance
