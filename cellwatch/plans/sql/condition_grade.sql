-- Good/Warning/Critical per reading from SoH and the guarded risk.
WITH pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id, reading_time
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM scores) WHERE rn = 1),
g AS (
  SELECT r.seq, r.soh,
         coalesce(CASE WHEN p.failure_probability < 0 THEN 0.0 WHEN p.failure_probability > 1 THEN 1.0 ELSE p.failure_probability END,
                  least(1.0, (100 - r.soh) / 100 + (r.temperature - 25) / 100)) AS risk
  FROM readings r LEFT JOIN pick p ON p.battery_id = r.battery_id AND p.reading_time = r.time)
SELECT seq, CASE WHEN soh > 85 AND risk < 0.3 THEN 'Good'
                 WHEN soh > 70 AND risk < 0.6 THEN 'Warning' ELSE 'Critical' END AS condition
FROM g
