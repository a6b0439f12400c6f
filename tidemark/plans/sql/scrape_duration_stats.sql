-- Scrape duration per instance and 5-minute window (identical rows once, NaN ignored).
WITH d AS (
  SELECT DISTINCT ts, instance, metric, labels, value, received_at
  FROM metric_samples WHERE metric = 'scrape_duration_seconds' AND NOT (isnan(value) OR lower(value::VARCHAR) LIKE '%nan%')
), g AS (
  SELECT instance, (epoch_us(ts) // 300000000) * 300 AS w, count(*)::BIGINT AS samples,
         avg(value) AS avg_s, max(value) AS max_s
  FROM d GROUP BY instance, w
)
SELECT g.instance, t.job, t.service, to_timestamp(g.w) AS window_start, g.samples, g.avg_s, g.max_s
FROM g LEFT JOIN scrape_targets t ON g.instance = t.instance
