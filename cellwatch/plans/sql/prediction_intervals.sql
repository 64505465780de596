-- Margins by sorting all earlier errors for each day.
WITH s AS (SELECT DISTINCT * FROM scores),
r AS (SELECT battery_id, time, arg_max(soh, seq) AS soh, arg_max(temperature, seq) AS temperature
      FROM readings GROUP BY 1, 2),
p AS (SELECT model_version, CAST(scored_at AT TIME ZONE 'UTC' AS DATE) AS day,
             abs(soh_prediction - soh) AS soh_error, abs(temperature_prediction - temperature) AS temperature_error
      FROM s JOIN r ON r.battery_id = s.battery_id AND r.time = s.reading_time),
e AS (SELECT model_version, 'soh' AS metric, day, soh_error AS error FROM p WHERE soh_error IS NOT NULL
      UNION ALL SELECT model_version, 'temperature', day, temperature_error FROM p WHERE temperature_error IS NOT NULL),
d AS (SELECT model_version, metric, day, count(*) AS pairs FROM e GROUP BY ALL),
m AS (SELECT d.*, (SELECT list_sort(list(e.error)) FROM e WHERE e.model_version = d.model_version
                   AND e.metric = d.metric AND e.day < d.day) AS known FROM d),
w AS (SELECT *, coalesce(len(known), 0) AS n, (9 * (coalesce(len(known), 0) + 1) + 9) // 10 AS k FROM m),
h AS (SELECT model_version, metric, day, pairs, n AS calibration_pairs, CASE WHEN k <= n THEN known[k] END AS half_width FROM w)
SELECT h.*, CASE WHEN half_width IS NOT NULL THEN (
         SELECT count(*) FROM e WHERE e.model_version = h.model_version AND e.metric = h.metric AND e.day = h.day
         AND e.error <= h.half_width) END AS covered
FROM h
