-- Newest reading per battery (time, then seq) with its chosen score and status.
WITH pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id, reading_time
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM scores) WHERE rn = 1),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id ORDER BY time DESC, seq DESC) AS rn
    FROM readings) WHERE rn = 1)
SELECT l.battery_id, l.time, l.soc, l.soh, l.voltage, l.current, l.temperature,
       l.charge_cycles, l.power_consumption, l.is_charging, l.seq,
       CASE WHEN l.soc < 15 OR l.soh < 75 OR l.temperature > 60 OR coalesce(p.failure_probability, 0) > 0.7 THEN 'CRITICAL'
            WHEN l.soc < 30 OR l.soh < 85 OR l.temperature > 45 OR coalesce(p.failure_probability, 0) > 0.3 THEN 'WARNING'
            ELSE 'NORMAL' END AS status,
       p.rul_prediction, p.failure_probability, p.scored_at AS prediction_timestamp
FROM latest l
LEFT JOIN pick p ON p.battery_id = l.battery_id AND p.reading_time = l.time
