-- 0-100 health score per reading with the chosen score's risk (NULL as 0).
WITH pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id, reading_time
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM scores) WHERE rn = 1)
SELECT r.seq,
       least(100.0, greatest(0.0,
         0.4 * r.soh + 0.2 * r.soc
         + 0.2 * CASE WHEN r.temperature < 20 THEN 50 + 2.5 * r.temperature
                      WHEN r.temperature > 40 THEN greatest(0.0, 100 - 2 * (r.temperature - 40))
                      ELSE 100.0 END
         + 20 * (1 - coalesce(p.failure_probability, 0)))) AS health_score
FROM readings r LEFT JOIN pick p ON p.battery_id = r.battery_id AND p.reading_time = r.time
