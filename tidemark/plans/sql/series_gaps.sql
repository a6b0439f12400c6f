-- Runs of ticks without up = 1 between an instance's first and last up tick.
WITH s AS (
  SELECT instance, value, ts, (epoch_us(ts) // 10000000) * 10 AS tick_s
  FROM metric_samples WHERE NOT (isnan(value) OR lower(value::VARCHAR) LIKE '%nan%') AND metric = 'up'
), tv AS (
  SELECT instance, tick_s, value FROM s
  QUALIFY row_number() OVER (PARTITION BY instance, tick_s ORDER BY ts DESC, value DESC) = 1
), ones AS (
  SELECT instance, tick_s, lag(tick_s) OVER (PARTITION BY instance ORDER BY tick_s) AS prev
  FROM tv WHERE value = 1
), gaps AS (
  SELECT instance, prev + 10 AS gs, tick_s - 10 AS ge FROM ones WHERE tick_s - prev > 10
)
SELECT g.instance, to_timestamp(g.gs) AS gap_start, to_timestamp(g.ge) AS gap_end,
       ((g.ge - g.gs) // 10 + 1)::BIGINT AS ticks,
       (SELECT count(*) FROM tv WHERE tv.instance = g.instance AND tv.value = 0
          AND tv.tick_s BETWEEN g.gs AND g.ge)::BIGINT AS down_ticks
FROM gaps g
