-- Maximal runs of consecutive readings above 45 C per battery.
WITH h AS (
  SELECT *, coalesce(temperature > 45, false) AS hot FROM readings),
g AS (
  SELECT *, sum(CASE WHEN hot THEN 0 ELSE 1 END)
              OVER (PARTITION BY battery_id ORDER BY time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
  FROM h)
SELECT battery_id, arg_min(seq, (time, seq)) AS start_seq, min(time) AS start_time, max(time) AS end_time,
       count(*) AS readings, max(temperature) AS peak_temperature
FROM g WHERE hot GROUP BY battery_id, episode
