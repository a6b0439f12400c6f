-- One value per series and 10-second tick: the latest sample (greatest value on equal ts).
WITH s AS (
  SELECT instance, metric, value, ts,
         array_to_string(list_transform(list_sort(map_keys(labels)),
           lambda k: k || '=' || coalesce(labels[k], '')), ',') AS labels_text,
         (epoch_us(ts) // 10000000) * 10 AS tick_s
  FROM metric_samples WHERE NOT (isnan(value) OR lower(value::VARCHAR) LIKE '%nan%')
)
SELECT instance, metric, labels_text, to_timestamp(tick_s) AS tick, value
FROM s
QUALIFY row_number() OVER (PARTITION BY instance, metric, labels_text, tick_s ORDER BY ts DESC, value DESC) = 1
