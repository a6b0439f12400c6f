-- Merged active intervals of critical alerts per (alertname, instance, dev), touching ones merged.
WITH c AS (
  SELECT alertname, instance, dev, starts_at AS f,
         coalesce(ends_at, received_at + INTERVAL 5 MINUTE) AS t
  FROM pushed_alerts WHERE severity = 'critical'
), c2 AS (SELECT * FROM c WHERE t > f),
m AS (
  SELECT *, max(t) OVER (PARTITION BY alertname, instance, dev ORDER BY f, t
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM c2
), g AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR f > reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY alertname, instance, dev ORDER BY f, t ROWS UNBOUNDED PRECEDING) AS grp
  FROM m
)
SELECT alertname, instance, dev, min(f) AS active_from, max(t) AS active_to, count(*)::BIGINT AS rows
FROM g GROUP BY alertname, instance, dev, grp
