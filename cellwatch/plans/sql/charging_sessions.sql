-- Charging sessions per battery: runs of consecutive charging readings in the observed
-- month, split where two charging readings are more than 15 minutes apart.
WITH r AS (
  SELECT *, coalesce(is_charging, false) AS c FROM readings
  WHERE time >= TIMESTAMP '2025-06-01 00:00:00' AND time < TIMESTAMP '2025-07-01 00:00:00'),
p AS (
  SELECT *, lag(time) OVER w AS prev_t, lag(c) OVER w AS prev_c
  FROM r WINDOW w AS (PARTITION BY battery_id ORDER BY time, seq)),
f AS (
  SELECT *, epoch_us(time) - epoch_us(prev_t) AS gap_us,
         c AND (NOT coalesce(prev_c, false) OR epoch_us(time) - epoch_us(prev_t) > 900e6) AS st
  FROM p),
g AS (
  SELECT *, sum(CASE WHEN st THEN 1 ELSE 0 END)
              OVER (PARTITION BY battery_id ORDER BY time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM f)
SELECT battery_id, arg_min(seq, (time, seq)) AS start_seq, min(time) AS start_time, max(time) AS end_time,
       CAST(count(*) AS BIGINT) AS readings,
       arg_min(soc, (time, seq)) AS start_soc, arg_max(soc, (time, seq)) AS end_soc,
       arg_max(soc, (time, seq)) - arg_min(soc, (time, seq)) AS soc_gained,
       sum(CASE WHEN st THEN 0.0 ELSE coalesce(power_consumption * gap_us / 3.6e12, 0.0) END) AS energy_kwh
FROM g WHERE c GROUP BY battery_id, session
