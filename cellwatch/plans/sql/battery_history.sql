-- Per battery, its newest 1000 readings of the 24 hours before 2025-07-01, with predictions.
WITH pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id, reading_time
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM scores) WHERE rn = 1),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id ORDER BY time DESC, seq DESC) AS rn
    FROM readings
    WHERE time > TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 24 HOUR) WHERE rn <= 1000)
SELECT w.seq, w.battery_id, w.time, w.soc, w.soh, w.voltage, w.current, w.temperature,
       w.charge_cycles, w.power_consumption, w.is_charging, w.created_at,
       p.rul_prediction, p.failure_probability, p.scored_at AS prediction_timestamp
FROM w LEFT JOIN pick p ON p.battery_id = w.battery_id AND p.reading_time = w.time
ORDER BY w.time DESC, w.seq DESC
