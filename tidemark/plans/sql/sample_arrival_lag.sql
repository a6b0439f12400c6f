-- Per instance and UTC hour of ts: samples, samples over 60 s late, greatest lag.
WITH d AS (SELECT DISTINCT ts, instance, metric, labels, value, received_at FROM metric_samples)
SELECT instance, to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS hour, count(*)::BIGINT AS samples,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 60)::BIGINT AS late_samples,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_lag_s
FROM d GROUP BY instance, (epoch_us(ts) // 3600000000) * 3600
