-- Predictions of each battery's latest reading (NULL when unscored) with its measures.
WITH pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id, reading_time
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM scores) WHERE rn = 1),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id ORDER BY time DESC, seq DESC) AS rn
    FROM readings) WHERE rn = 1)
SELECT l.battery_id, p.rul_prediction, p.failure_probability, p.scored_at AS prediction_timestamp,
       l.soc, l.soh, l.temperature, l.charge_cycles
FROM latest l LEFT JOIN pick p ON p.battery_id = l.battery_id AND p.reading_time = l.time
