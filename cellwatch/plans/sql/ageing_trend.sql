-- Slope of the state of health in points per 30 days, over 360 days and over the last 90 of them.
WITH used AS (
  SELECT battery_id, 100 * SoH AS soh, recorded_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 90 DAY AS recent,
         (epoch_us(recorded_at) - epoch_us(TIMESTAMPTZ '2025-07-01 00:00:00+00')) / (30 * 86400e6) AS months
  FROM training_samples JOIN training_times USING (sample_id)
  WHERE SoH BETWEEN 0 AND 1 AND lower(CAST(SoH AS VARCHAR)) NOT IN ('nan', '-nan')
    AND recorded_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 360 DAY
    AND recorded_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'),
rates AS (
  SELECT battery_id, count(*) AS lines,
         CASE WHEN count(DISTINCT months) > 1 THEN regr_slope(soh, months) END AS soh_per_30_days,
         count(*) FILTER (recent) AS recent_lines,
         CASE WHEN count(DISTINCT months) FILTER (recent) > 1
              THEN regr_slope(soh, months) FILTER (recent) END AS recent_soh_per_30_days
  FROM used GROUP BY battery_id)
SELECT *, CASE WHEN soh_per_30_days IS NULL OR recent_soh_per_30_days IS NULL THEN NULL
               ELSE recent_lines < lines AND recent_soh_per_30_days < soh_per_30_days END AS speeding_up
FROM rates
