-- Process CPU rate above 0.8 on Spark services held for 120 s.
WITH s AS (
  SELECT instance, metric, value, ts, labels,
         array_to_string(list_transform(list_sort(map_keys(labels)),
           lambda k: k || '=' || coalesce(labels[k], '')), ',') AS labels_text,
         (epoch_us(ts) // 10000000) * 10 AS tick_s
  FROM metric_samples
  WHERE NOT (isnan(value) OR lower(value::VARCHAR) LIKE '%nan%') AND metric IN ('kafka_request_latency_ms', 'jvm_memory_bytes_used', 'jvm_memory_bytes_max',
                             'jvm_gc_collection_seconds_sum', 'process_cpu_seconds_total')
), tv AS (
  SELECT * FROM s
  QUALIFY row_number() OVER (PARTITION BY instance, metric, labels_text, tick_s ORDER BY ts DESC, value DESC) = 1
), win AS (
  SELECT instance, metric, labels_text, labels, tick_s,
         list(value) OVER w AS vals, min(tick_s) OVER w AS t0, count(*) OVER w AS n
  FROM tv WHERE metric IN ('jvm_gc_collection_seconds_sum', 'process_cpu_seconds_total')
  WINDOW w AS (PARTITION BY instance, metric, labels_text ORDER BY tick_s RANGE BETWEEN 50 PRECEDING AND CURRENT ROW)
), rates AS (
  SELECT instance, metric, labels_text, labels, tick_s,
         list_sum(list_transform(range(2, n + 1),
           lambda i: CASE WHEN vals[i] < vals[i - 1] THEN vals[i] ELSE vals[i] - vals[i - 1] END)) / (tick_s - t0) AS value
  FROM win WHERE n >= 2
), ratio AS (
  SELECT u.instance, u.labels_text, u.labels, u.tick_s, u.value / m.value AS value
  FROM tv u JOIN tv m ON u.instance = m.instance AND u.labels_text = m.labels_text AND u.tick_s = m.tick_s
  WHERE u.metric = 'jvm_memory_bytes_used' AND m.metric = 'jvm_memory_bytes_max' AND m.value <> 0
), vals AS (
  SELECT 'KafkaHighRequestLatency' AS alertname, instance, labels_text, tick_s, value, labels['request'] AS detail,
         100.0 AS thr, 60 AS hold_s FROM tv WHERE metric = 'kafka_request_latency_ms'
  UNION ALL
  SELECT 'SparkHighMemoryUsage', instance, labels_text, tick_s, value, labels['area'], 0.85, 120 FROM ratio
  UNION ALL
  SELECT 'SparkHighGCTime', instance, labels_text, tick_s, value, labels['gc'], 0.10, 60
  FROM rates WHERE metric = 'jvm_gc_collection_seconds_sum'
  UNION ALL
  SELECT 'SparkHighCPUUsage', instance, labels_text, tick_s, value, NULL, 0.8, 120
  FROM rates WHERE metric = 'process_cpu_seconds_total'
), tagged AS (
  SELECT vals.*, t.service FROM vals LEFT JOIN scrape_targets t ON vals.instance = t.instance
  WHERE vals.alertname = 'KafkaHighRequestLatency' OR coalesce(regexp_full_match(t.service, 'spark.*'), false)
), c AS (
  SELECT *, tick_s // 10 - row_number() OVER (PARTITION BY alertname, instance, labels_text ORDER BY tick_s) AS island
  FROM tagged WHERE value > thr
), r AS (
  SELECT *, min(tick_s) OVER (PARTITION BY alertname, instance, labels_text, island) AS since FROM c
), states AS (
  SELECT alertname, to_timestamp(tick_s) AS tick, instance, service, detail, value,
         CASE WHEN tick_s - since >= hold_s THEN 'firing' ELSE 'pending' END AS state,
         to_timestamp(since) AS active_since
  FROM r
)
SELECT tick, instance, service, detail, value, state, active_since FROM states WHERE alertname = 'SparkHighCPUUsage'
