-- Error and bias of SoH and temperature predictions per model release, week and metric.
WITH s AS (SELECT DISTINCT * FROM scores),
j AS (
  SELECT s.model_version, CAST(date_trunc('week', s.reading_time) AS DATE) AS week,
         r.soh, r.temperature, s.soh_prediction, s.temperature_prediction
  FROM s JOIN readings r ON r.battery_id = s.battery_id AND r.time = s.reading_time),
u AS (
  SELECT model_version, week, 'soh' AS metric, soh_prediction - soh AS d FROM j WHERE soh_prediction IS NOT NULL
  UNION ALL
  SELECT model_version, week, 'temperature', temperature_prediction - temperature FROM j WHERE temperature_prediction IS NOT NULL)
SELECT model_version, week, metric, count(*) AS pairs, avg(abs(d)) AS mae, avg(d) AS bias, max(abs(d)) AS max_abs_error
FROM u GROUP BY 1, 2, 3
