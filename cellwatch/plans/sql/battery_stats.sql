-- Per-battery statistics over the 24 hours before 2025-07-01; zero count for idle batteries.
WITH pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id, reading_time
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM scores) WHERE rn = 1),
w AS (
  SELECT r.*, p.rul_prediction, p.failure_probability
  FROM readings r LEFT JOIN pick p ON p.battery_id = r.battery_id AND p.reading_time = r.time
  WHERE r.time > TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 24 HOUR),
agg AS (
  SELECT battery_id, count(*) AS total_records, avg(soc) AS avg_soc, min(soc) AS min_soc,
         max(soc) AS max_soc, avg(soh) AS avg_soh, avg(temperature) AS avg_temperature,
         max(temperature) AS max_temperature, avg(voltage) AS avg_voltage, avg(current) AS avg_current,
         max(charge_cycles) AS total_cycles, avg(rul_prediction) AS avg_rul,
         avg(failure_probability) AS avg_failure_risk
  FROM w GROUP BY battery_id)
SELECT b.battery_id, CAST(coalesce(a.total_records, 0) AS BIGINT) AS total_records,
       a.avg_soc, a.min_soc, a.max_soc, a.avg_soh, a.avg_temperature, a.max_temperature,
       a.avg_voltage, a.avg_current, a.total_cycles, a.avg_rul, a.avg_failure_risk
FROM (SELECT DISTINCT battery_id FROM readings) b LEFT JOIN agg a USING (battery_id)
