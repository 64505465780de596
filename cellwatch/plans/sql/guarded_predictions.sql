-- Clamped predictions with rule-based fallbacks, one row per prediction that has a reading.
WITH s AS (SELECT DISTINCT * FROM scores),
r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id, time ORDER BY seq DESC) AS rn FROM readings)
  WHERE rn = 1)
SELECT s.score_id,
       CASE WHEN s.rul_prediction IS NOT NULL THEN greatest(0.0, s.rul_prediction)
            ELSE greatest(0.0, 1000.0 - r.charge_cycles) END AS rul,
       CASE WHEN s.failure_probability IS NOT NULL THEN least(1.0, greatest(0.0, s.failure_probability))
            ELSE least(1.0, (100 - r.soh) / 100 + (r.temperature - 25) / 100) END AS failure_probability,
       CASE WHEN s.soh_prediction IS NOT NULL THEN least(100.0, greatest(0.0, s.soh_prediction))
            ELSE r.soh END AS soh
FROM s JOIN r ON r.battery_id = s.battery_id AND r.time = s.reading_time
