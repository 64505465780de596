-- Hourly per-battery means of the measures and of the logged predictions.
WITH pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id, reading_time
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM scores) WHERE rn = 1)
SELECT date_trunc('hour', r.time) AS bucket, r.battery_id,
       avg(r.soc) AS avg_soc, avg(r.soh) AS avg_soh, avg(r.temperature) AS avg_temperature,
       avg(r.voltage) AS avg_voltage, avg(r.current) AS avg_current,
       max(r.charge_cycles) AS max_cycles, avg(p.rul_prediction) AS avg_rul,
       avg(p.failure_probability) AS avg_failure_prob
FROM readings r LEFT JOIN pick p ON p.battery_id = r.battery_id AND p.reading_time = r.time
GROUP BY 1, 2
