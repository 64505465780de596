-- Final hourly accuracy, RMSE and MAE per metric over the whole prediction log.
WITH pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id, reading_time
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM scores) WHERE rn = 1),
s AS (
  SELECT r.*, p.soh_prediction, p.temperature_prediction, p.rul_prediction
  FROM readings r JOIN pick p ON p.battery_id = r.battery_id AND p.reading_time = r.time),
u AS (
  SELECT date_trunc('hour', time) AS bucket, 'soh' AS metric, soh AS a, soh_prediction AS p FROM s
  UNION ALL SELECT date_trunc('hour', time), 'temperature', temperature, temperature_prediction FROM s
  UNION ALL SELECT date_trunc('hour', time), 'rul',
    least(1000.0, greatest(0.0, 1000 * pow(greatest(0.0, 1000.0 - charge_cycles) / 1000, 0.8)
                                * (pow(soh / 100, 1.2) / exp(0.05 * (temperature - 25))))),
    rul_prediction FROM s)
SELECT bucket, metric, count(*) AS pairs,
       avg(CASE WHEN greatest(abs(p), abs(a)) = 0 THEN 100.0
                ELSE 100 * (1 - abs(p - a) / greatest(abs(p), abs(a))) END) AS accuracy,
       sqrt(avg((p - a) * (p - a))) AS rmse, avg(abs(p - a)) AS mae
FROM u WHERE p IS NOT NULL GROUP BY bucket, metric
