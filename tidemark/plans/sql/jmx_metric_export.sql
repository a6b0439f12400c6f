-- Allowed bean readings with their exported metric names.
WITH names AS (
  WITH b AS (
    SELECT DISTINCT bean FROM jmx_readings
    WHERE split_part(bean, '<', 1) IN ('kafka.server', 'kafka.controller', 'kafka.network', 'kafka.log', 'java.lang')
  ), r AS (
    SELECT bean,
      CASE
        WHEN regexp_full_match(bean, 'kafka\.server<type=(.+), name=(.+)><>Value') THEN 1
        WHEN regexp_full_match(bean, 'kafka\.controller<type=(.+), name=(.+)><>Value') THEN 2
        WHEN regexp_full_match(bean, 'kafka\.network<type=(.+), name=(.+)><>Value') THEN 3
        WHEN regexp_full_match(bean, 'kafka\.log<type=(.+), name=(.+)><>Value') THEN 4
        WHEN regexp_full_match(bean, 'java\.lang<type=(.+), name=(.+)><>Value') THEN 5
        ELSE 6 END AS rule
    FROM b
  ), n AS (
    SELECT bean, rule,
      CASE rule
        WHEN 6 THEN bean
        ELSE replace(split_part(bean, '<', 1), '.', '_') || '_'
             || regexp_extract(bean, '^[^<]*<type=(.+), name=(.+)><>Value$', 1) || '_'
             || regexp_extract(bean, '^[^<]*<type=(.+), name=(.+)><>Value$', 2)
      END AS raw
    FROM r
  )
  SELECT bean, regexp_replace(regexp_replace(lower(raw), '[^a-z0-9_:]+', '_', 'g'), '^_+|_+$', '', 'g') AS metric,
         rule::INTEGER AS rule
  FROM n
)
SELECT j.ts, j.instance, j.bean, names.metric, j.value FROM jmx_readings j JOIN names ON j.bean = names.bean
