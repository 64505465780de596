-- Per UTC day: batteries, readings, status counts, mean SoH, peak temperature, scored readings.
WITH pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id, reading_time
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM scores) WHERE rn = 1),
s AS (
  SELECT r.*, p.score_id,
         CASE WHEN r.soc < 15 OR r.soh < 75 OR r.temperature > 60 OR coalesce(p.failure_probability, 0) > 0.7 THEN 'CRITICAL'
              WHEN r.soc < 30 OR r.soh < 85 OR r.temperature > 45 OR coalesce(p.failure_probability, 0) > 0.3 THEN 'WARNING'
              ELSE 'NORMAL' END AS status
  FROM readings r LEFT JOIN pick p ON p.battery_id = r.battery_id AND p.reading_time = r.time)
SELECT CAST(time AS DATE) AS day, count(DISTINCT battery_id) AS batteries, count(*) AS readings,
       count(*) FILTER (WHERE status = 'NORMAL') AS normal,
       count(*) FILTER (WHERE status = 'WARNING') AS warning,
       count(*) FILTER (WHERE status = 'CRITICAL') AS critical,
       avg(soh) AS avg_soh, max(temperature) AS max_temperature,
       count(score_id) AS scored
FROM s GROUP BY 1
