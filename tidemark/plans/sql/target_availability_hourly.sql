-- Per instance and UTC hour with an up value: up, down and missing ticks, availability.
WITH s AS (
  SELECT instance, value, ts, (epoch_us(ts) // 10000000) * 10 AS tick_s
  FROM metric_samples WHERE NOT (isnan(value) OR lower(value::VARCHAR) LIKE '%nan%') AND metric = 'up'
), tv AS (
  SELECT instance, tick_s, value FROM s
  QUALIFY row_number() OVER (PARTITION BY instance, tick_s ORDER BY ts DESC, value DESC) = 1
)
SELECT instance, to_timestamp((tick_s // 3600) * 3600) AS hour,
       count(*) FILTER (WHERE value = 1)::BIGINT AS up_ticks,
       count(*) FILTER (WHERE value = 0)::BIGINT AS down_ticks,
       (360 - count(*) FILTER (WHERE value = 1) - count(*) FILTER (WHERE value = 0))::BIGINT AS missing_ticks,
       CASE WHEN count(*) FILTER (WHERE value IN (0, 1)) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE value = 1) / count(*) FILTER (WHERE value IN (0, 1)) END AS availability
FROM tv GROUP BY instance, (tick_s // 3600) * 3600
