-- Hourly rollup as half-hourly refreshes (3-day horizon, 1-hour lag) leave it at 2025-07-01.
WITH b AS (
  SELECT *, date_trunc('hour', time) AS bucket FROM readings)
SELECT bucket, battery_id, count(*) AS readings, avg(soc) AS avg_soc, avg(soh) AS avg_soh,
       avg(temperature) AS avg_temperature, avg(voltage) AS avg_voltage, avg(current) AS avg_current,
       max(charge_cycles) AS max_cycles
FROM b
WHERE bucket + INTERVAL 2 HOUR <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
  AND created_at <= least(TIMESTAMPTZ '2025-07-01 00:00:00+00', bucket + INTERVAL 3 DAY)
GROUP BY 1, 2
