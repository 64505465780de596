-- The single newest reading of the fleet with status and logged predictions.
WITH pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id, reading_time
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM scores) WHERE rn = 1),
n AS (SELECT * FROM readings ORDER BY time DESC, seq DESC LIMIT 1)
SELECT n.battery_id, n.time, n.soc, n.soh, n.voltage, n.current, n.temperature,
       CASE WHEN n.soc < 15 OR n.soh < 75 OR n.temperature > 60 OR coalesce(p.failure_probability, 0) > 0.7 THEN 'CRITICAL'
            WHEN n.soc < 30 OR n.soh < 85 OR n.temperature > 45 OR coalesce(p.failure_probability, 0) > 0.3 THEN 'WARNING'
            ELSE 'NORMAL' END AS status,
       p.rul_prediction, 100 * p.failure_probability AS failure_pct
FROM n LEFT JOIN pick p ON p.battery_id = n.battery_id AND p.reading_time = n.time
