-- Every distinct sample with its target's job and service.
WITH d AS (SELECT DISTINCT ts, instance, metric, labels, value, received_at FROM metric_samples)
SELECT d.ts, d.instance, t.job, t.service, d.metric,
       array_to_string(list_transform(list_sort(map_keys(d.labels)),
         lambda k: k || '=' || coalesce(d.labels[k], '')), ',') AS labels_text, d.value
FROM d LEFT JOIN scrape_targets t ON d.instance = t.instance
