-- Actual versus predicted per scored reading and metric, with error and guarded accuracy.
WITH pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id, reading_time
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM scores) WHERE rn = 1),
s AS (
  SELECT r.*, p.rul_prediction, p.failure_probability, p.soh_prediction, p.temperature_prediction
  FROM readings r JOIN pick p ON p.battery_id = r.battery_id AND p.reading_time = r.time),
pairs AS (
  SELECT seq, battery_id, 'soh' AS metric, soh AS actual, soh_prediction AS predicted FROM s
  UNION ALL SELECT seq, battery_id, 'temperature', temperature, temperature_prediction FROM s
  UNION ALL SELECT seq, battery_id, 'rul', greatest(0.0, trunc(1000.0 - charge_cycles - 5 * (100 - soh))), rul_prediction FROM s
  UNION ALL SELECT seq, battery_id, 'failure_probability',
         least(1.0, greatest(0.0, 0.5e0 * (100 - soh) / 100 + 0.3e0 * (temperature - 25) / 100 + 0.2e0 * charge_cycles / 1000)),
         failure_probability FROM s),
pp AS (SELECT * FROM pairs WHERE predicted IS NOT NULL)
SELECT seq, battery_id, metric, actual, predicted, round(abs(predicted - actual), 2) AS error,
       round(greatest(0.0, 100 - 100 * abs(predicted - actual) / greatest(abs(actual), 0.001)), 1) AS accuracy
FROM pp
