-- The 20 batteries with the steepest least-squares SoH decline per 100 charge cycles.
WITH v AS (
  SELECT * FROM readings
  WHERE soc BETWEEN 0 AND 100 AND soh BETWEEN 0 AND 100 AND temperature BETWEEN -40 AND 100),
b AS (
  SELECT battery_id, count(*) AS readings, regr_slope(soh, CAST(charge_cycles AS DOUBLE)) AS slope
  FROM v GROUP BY battery_id HAVING count(DISTINCT charge_cycles) >= 2)
SELECT CAST(row_number() OVER (ORDER BY slope, battery_id) AS INTEGER) AS rank, battery_id, readings,
       100 * slope AS soh_per_100_cycles
FROM b ORDER BY slope, battery_id LIMIT 20
