-- Bean readings whose domain (text before the first '<') is one of the five allowed ones.
SELECT ts, instance, bean, value FROM jmx_readings
WHERE split_part(bean, '<', 1) IN ('kafka.server', 'kafka.controller', 'kafka.network', 'kafka.log', 'java.lang')
