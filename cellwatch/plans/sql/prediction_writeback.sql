-- Every reading with its chosen logged score attached and status recomputed.
WITH pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id, reading_time
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM scores) WHERE rn = 1)
SELECT r.seq, r.battery_id, r.time, r.soc, r.soh, r.voltage, r.current, r.temperature,
       r.charge_cycles, r.power_consumption, r.is_charging, r.created_at,
       CASE WHEN r.soc < 15 OR r.soh < 75 OR r.temperature > 60 OR coalesce(p.failure_probability, 0) > 0.7 THEN 'CRITICAL'
            WHEN r.soc < 30 OR r.soh < 85 OR r.temperature > 45 OR coalesce(p.failure_probability, 0) > 0.3 THEN 'WARNING'
            ELSE 'NORMAL' END AS status,
       p.rul_prediction, p.failure_probability, p.scored_at AS prediction_timestamp
FROM readings r
LEFT JOIN pick p ON p.battery_id = r.battery_id AND p.reading_time = r.time
