-- Display bands of every reading's measures and logged predictions.
WITH pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id, reading_time
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM scores) WHERE rn = 1)
SELECT r.seq,
       CASE WHEN r.soc > 50 THEN 'good' WHEN r.soc > 20 THEN 'warning' ELSE 'critical' END AS soc_band,
       CASE WHEN r.soh > 85 THEN 'good' WHEN r.soh > 70 THEN 'warning' ELSE 'critical' END AS soh_band,
       CASE WHEN r.temperature < 40 THEN 'good' WHEN r.temperature < 60 THEN 'warning' ELSE 'critical' END AS temperature_band,
       CASE WHEN p.failure_probability IS NULL THEN NULL WHEN p.failure_probability < 0.3 THEN 'good'
            WHEN p.failure_probability < 0.6 THEN 'warning' ELSE 'critical' END AS risk_band,
       CASE WHEN p.rul_prediction IS NULL THEN NULL WHEN p.rul_prediction < 100 THEN 'red'
            WHEN p.rul_prediction < 500 THEN 'yellow' ELSE 'green' END AS rul_band
FROM readings r LEFT JOIN pick p ON p.battery_id = r.battery_id AND p.reading_time = r.time
