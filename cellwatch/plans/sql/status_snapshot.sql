-- Flat current state per battery with guarded predictions and condition grade.
WITH pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id, reading_time
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM scores) WHERE rn = 1),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id ORDER BY time DESC, seq DESC) AS rn
    FROM readings) WHERE rn = 1),
g AS (
  SELECT l.*,
         coalesce(CASE WHEN p.failure_probability < 0 THEN 0.0 WHEN p.failure_probability > 1 THEN 1.0 ELSE p.failure_probability END,
                  least(1.0, (100 - l.soh) / 100 + (l.temperature - 25) / 100)) AS risk,
         CASE WHEN p.rul_prediction IS NOT NULL THEN greatest(p.rul_prediction, 0.0)
              ELSE greatest(1000.0 - l.charge_cycles, 0.0) END AS rul
  FROM latest l LEFT JOIN pick p ON p.battery_id = l.battery_id AND p.reading_time = l.time)
SELECT battery_id, round(soc, 1) AS soc, round(soh, 1) AS soh, round(temperature, 1) AS temperature,
       round(voltage, 1) AS voltage, round(current, 1) AS current,
       round(risk, 3) AS failure_probability, rul, charge_cycles, is_charging,
       CASE WHEN soh > 85 AND risk < 0.3 THEN 'Good'
            WHEN soh > 70 AND risk < 0.6 THEN 'Warning' ELSE 'Critical' END AS condition
FROM g
