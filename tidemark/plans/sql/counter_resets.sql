-- Per counter series: drops between consecutive tick values, first and last tick.
WITH s AS (
  SELECT instance, metric, value, ts,
         array_to_string(list_transform(list_sort(map_keys(labels)),
           lambda k: k || '=' || coalesce(labels[k], '')), ',') AS labels_text,
         (epoch_us(ts) // 10000000) * 10 AS tick_s
  FROM metric_samples
  WHERE NOT (isnan(value) OR lower(value::VARCHAR) LIKE '%nan%') AND metric IN ('jvm_gc_collection_seconds_sum', 'process_cpu_seconds_total')
), tv AS (
  SELECT instance, metric, labels_text, tick_s, value FROM s
  QUALIFY row_number() OVER (PARTITION BY instance, metric, labels_text, tick_s ORDER BY ts DESC, value DESC) = 1
), d AS (
  SELECT *, CASE WHEN value < lag(value) OVER (PARTITION BY instance, metric, labels_text ORDER BY tick_s)
                 THEN 1 ELSE 0 END AS reset
  FROM tv
)
SELECT instance, metric, labels_text, sum(reset)::BIGINT AS resets,
       to_timestamp(min(tick_s)) AS first_tick, to_timestamp(max(tick_s)) AS last_tick
FROM d GROUP BY instance, metric, labels_text
