-- Latest reading per battery that is WARNING/CRITICAL or trips an alert threshold.
WITH pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id, reading_time
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM scores) WHERE rn = 1),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id ORDER BY time DESC, seq DESC) AS rn
    FROM readings) WHERE rn = 1),
st AS (
  SELECT l.battery_id, l.soc, l.soh, l.temperature, p.failure_probability, p.rul_prediction,
         CASE WHEN l.soc < 15 OR l.soh < 75 OR l.temperature > 60 OR coalesce(p.failure_probability, 0) > 0.7 THEN 'CRITICAL'
              WHEN l.soc < 30 OR l.soh < 85 OR l.temperature > 45 OR coalesce(p.failure_probability, 0) > 0.3 THEN 'WARNING'
              ELSE 'NORMAL' END AS status,
         l.time
  FROM latest l LEFT JOIN pick p ON p.battery_id = l.battery_id AND p.reading_time = l.time)
SELECT * FROM st
WHERE status IN ('WARNING', 'CRITICAL') OR soc < 20 OR temperature > 60
   OR failure_probability > 0.7 OR rul_prediction < 100
