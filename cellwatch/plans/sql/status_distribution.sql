-- Readings per status in June 2025 (bounds inclusive), status using the chosen score's risk.
WITH pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id, reading_time
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM scores) WHERE rn = 1)
SELECT CASE WHEN r.soc < 15 OR r.soh < 75 OR r.temperature > 60 OR coalesce(p.failure_probability, 0) > 0.7 THEN 'CRITICAL'
            WHEN r.soc < 30 OR r.soh < 85 OR r.temperature > 45 OR coalesce(p.failure_probability, 0) > 0.3 THEN 'WARNING'
            ELSE 'NORMAL' END AS status,
       count(*) AS readings
FROM readings r LEFT JOIN pick p ON p.battery_id = r.battery_id AND p.reading_time = r.time
WHERE r.time BETWEEN TIMESTAMPTZ '2025-06-01 00:00:00+00' AND TIMESTAMPTZ '2025-07-01 00:00:00+00'
GROUP BY 1
