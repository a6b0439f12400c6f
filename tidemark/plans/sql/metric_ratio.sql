-- JVM memory used / max per instance, area and tick; a missing or zero max gives no row.
WITH s AS (
  SELECT instance, metric, value, ts, labels['area'] AS area,
         array_to_string(list_transform(list_sort(map_keys(labels)),
           lambda k: k || '=' || coalesce(labels[k], '')), ',') AS labels_text,
         (epoch_us(ts) // 10000000) * 10 AS tick_s
  FROM metric_samples
  WHERE NOT (isnan(value) OR lower(value::VARCHAR) LIKE '%nan%') AND metric IN ('jvm_memory_bytes_used', 'jvm_memory_bytes_max')
), tv AS (
  SELECT * FROM s
  QUALIFY row_number() OVER (PARTITION BY instance, metric, labels_text, tick_s ORDER BY ts DESC, value DESC) = 1
)
SELECT u.instance, u.area, to_timestamp(u.tick_s) AS tick, u.value / m.value AS ratio
FROM tv u JOIN tv m
  ON u.instance = m.instance AND u.labels_text = m.labels_text AND u.tick_s = m.tick_s
WHERE u.metric = 'jvm_memory_bytes_used' AND m.metric = 'jvm_memory_bytes_max' AND m.value <> 0
