-- What nightly maintenance at 2025-07-01 does to each day: 30 days stay, days older than a week are compacted.
WITH d AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows_before,
         count(*) FILTER (time < TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 30 DAY) AS rows_removed
  FROM readings GROUP BY 1)
SELECT day, CASE WHEN rows_removed = rows_before THEN 'expired'
                 WHEN day + 1 <= DATE '2025-07-01' - 7 THEN 'compacted' ELSE 'kept' END AS action,
       rows_before, rows_removed, rows_before - rows_removed AS rows_after
FROM d
