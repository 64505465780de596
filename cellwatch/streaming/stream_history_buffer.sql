-- Final buffer: per battery its newest 1000 distinct samples (scores with a reading).
WITH s AS (SELECT DISTINCT * FROM scores),
r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id, time ORDER BY seq DESC) AS rn FROM readings)
  WHERE rn = 1),
j AS (
  SELECT s.battery_id, s.score_id, s.scored_at, s.reading_time, r.soh AS actual_soh,
         r.temperature AS actual_temperature, s.soh_prediction AS predicted_soh,
         s.temperature_prediction AS predicted_temperature, s.rul_prediction AS predicted_rul,
         s.failure_probability AS predicted_failure_probability,
         row_number() OVER (PARTITION BY s.battery_id ORDER BY s.scored_at DESC, s.score_id DESC) AS k
  FROM s JOIN r ON r.battery_id = s.battery_id AND r.time = s.reading_time)
SELECT battery_id, score_id, scored_at, reading_time, actual_soh, actual_temperature, predicted_soh,
       predicted_temperature, predicted_rul, predicted_failure_probability
FROM j WHERE k <= 1000
