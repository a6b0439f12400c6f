-- Per target: the latest tick with an up value and whether it is 1.
WITH s AS (
  SELECT instance, value, ts, (epoch_us(ts) // 10000000) * 10 AS tick_s
  FROM metric_samples WHERE NOT (isnan(value) OR lower(value::VARCHAR) LIKE '%nan%') AND metric = 'up'
), tv AS (
  SELECT instance, tick_s, value FROM s
  QUALIFY row_number() OVER (PARTITION BY instance, tick_s ORDER BY ts DESC, value DESC) = 1
), last AS (
  SELECT instance, tick_s, value FROM tv
  QUALIFY row_number() OVER (PARTITION BY instance ORDER BY tick_s DESC) = 1
)
SELECT t.instance, t.job, t.service, to_timestamp(l.tick_s) AS last_tick, coalesce(l.value = 1, false) AS is_up
FROM scrape_targets t LEFT JOIN last l ON t.instance = l.instance
