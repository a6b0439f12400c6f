-- Samples of jvm_memory_bytes_used whose service fully matches 'spark.*' (identical rows once).
WITH d AS (SELECT DISTINCT ts, instance, metric, labels, value, received_at FROM metric_samples
           WHERE metric = 'jvm_memory_bytes_used')
SELECT d.ts, d.instance, t.service,
       array_to_string(list_transform(list_sort(map_keys(d.labels)),
         lambda k: k || '=' || coalesce(d.labels[k], '')), ',') AS labels_text, d.value
FROM d JOIN scrape_targets t ON d.instance = t.instance
WHERE regexp_full_match(t.service, 'spark.*')
