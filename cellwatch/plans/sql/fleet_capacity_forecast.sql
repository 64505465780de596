-- Per battery over valid readings in the observed month: SoH change per cycle, cycles per
-- day, newest SoH, and the projected cycles, days and date until SoH reaches 80%.
WITH valid AS (
  SELECT *, (epoch_us(time) - epoch_us(TIMESTAMP '2025-06-01 00:00:00')) / 86400e6 AS days,
         row_number() OVER (PARTITION BY battery_id ORDER BY time DESC, seq DESC) AS rn
  FROM readings
  WHERE soc BETWEEN 0 AND 100 AND soh BETWEEN 0 AND 100 AND temperature BETWEEN -40 AND 100
    AND time >= TIMESTAMP '2025-06-01 00:00:00' AND time < TIMESTAMP '2025-07-01 00:00:00'),
per AS (
  SELECT battery_id, CAST(count(*) AS BIGINT) AS readings,
         max(CASE WHEN rn = 1 THEN soh END) AS current_soh,
         regr_slope(soh, CAST(charge_cycles AS DOUBLE)) AS soh_per_cycle,
         regr_slope(CAST(charge_cycles AS DOUBLE), days) AS cycles_per_day
  FROM valid GROUP BY battery_id),
proj AS (
  SELECT *, CASE WHEN current_soh - 80 <= 0 THEN 0.0
                 WHEN soh_per_cycle < 0 THEN (current_soh - 80) / -soh_per_cycle END AS cycles_to_end_of_life
  FROM per),
dd AS (
  SELECT *, CASE WHEN cycles_to_end_of_life = 0 THEN 0.0
                 WHEN cycles_per_day > 0 THEN cycles_to_end_of_life / cycles_per_day END AS days_to_end_of_life
  FROM proj)
SELECT battery_id, readings, current_soh, soh_per_cycle, cycles_per_day, cycles_to_end_of_life,
       days_to_end_of_life,
       CASE WHEN days_to_end_of_life < 2900000 THEN CAST(TIMESTAMP '2025-07-01 00:00:00'
            + to_seconds(CAST(floor(days_to_end_of_life * 86400) AS BIGINT)) AS DATE) END AS end_of_life_date
FROM dd
