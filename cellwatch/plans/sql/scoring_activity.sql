-- Per model release: distinct predictions, readings covered, replayed rows and orphan predictions.
WITH k AS (SELECT DISTINCT battery_id, time FROM readings),
j AS (
  SELECT s.*, k.time IS NOT NULL AS hit
  FROM scores s LEFT JOIN k ON k.battery_id = s.battery_id AND k.time = s.reading_time)
SELECT model_version, count(DISTINCT score_id) AS predictions,
       count(DISTINCT CASE WHEN hit THEN (battery_id, reading_time) END) AS readings_scored,
       count(*) - count(DISTINCT score_id) AS replayed_rows,
       count(DISTINCT CASE WHEN NOT hit THEN score_id END) AS orphan_predictions
FROM j GROUP BY model_version
