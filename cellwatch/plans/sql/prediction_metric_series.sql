-- Actual and predicted values of scored readings as named series, NULL values omitted.
WITH pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id, reading_time
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM scores) WHERE rn = 1),
s AS (
  SELECT r.time, r.battery_id, r.seq, r.soh, r.temperature, p.*
  FROM readings r JOIN pick p ON p.battery_id = r.battery_id AND p.reading_time = r.time),
u AS (
  SELECT time, battery_id, seq, 'actual_soh' AS metric, soh AS value FROM s
  UNION ALL SELECT time, battery_id, seq, 'actual_temperature', temperature FROM s
  UNION ALL SELECT time, battery_id, seq, 'predicted_soh', soh_prediction FROM s
  UNION ALL SELECT time, battery_id, seq, 'predicted_temperature', temperature_prediction FROM s
  UNION ALL SELECT time, battery_id, seq, 'predicted_rul', rul_prediction FROM s
  UNION ALL SELECT time, battery_id, seq, 'predicted_failure_probability', failure_probability FROM s)
SELECT * FROM u WHERE value IS NOT NULL
