-- Charging state machine on SoC (on at <= 20, off at >= 99) and completed cycles per battery.
WITH d AS (
  SELECT seq, battery_id, time,
         CASE WHEN soc <= 20 THEN true WHEN soc >= 99 THEN false END AS decisive
  FROM readings),
s AS (
  SELECT *, coalesce(last_value(decisive IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS before
  FROM d WINDOW w AS (PARTITION BY battery_id ORDER BY time, seq)),
c AS (
  SELECT *, coalesce(decisive, before) AS charging FROM s)
SELECT seq, charging,
       sum(CASE WHEN before AND NOT charging THEN 1 ELSE 0 END)
         OVER (PARTITION BY battery_id ORDER BY time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS observed_cycles
FROM c
