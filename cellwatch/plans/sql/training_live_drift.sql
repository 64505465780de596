-- Distance of the two distributions at every value of either side.
WITH v AS (
  UNPIVOT (SELECT 'training' AS side, 100 * SoC AS soc, 100 * SoH AS soh, Battery_Voltage AS voltage,
                  Battery_Current AS current, Battery_Temperature AS temperature, Charge_Cycles AS charge_cycles,
                  1000 * Power_Consumption AS power_consumption FROM training_samples
           UNION ALL SELECT 'live', soc, soh, voltage, current, temperature, CAST(charge_cycles AS DOUBLE),
                            power_consumption FROM readings)
  ON soc, soh, voltage, current, temperature, charge_cycles, power_consumption INTO NAME feature VALUE value),
c AS (
  SELECT feature, round(value, 2) AS value, count(*) FILTER (side = 'training') AS t, count(*) FILTER (side = 'live') AS l
  FROM v WHERE lower(CAST(value AS VARCHAR)) NOT IN ('nan', '-nan') GROUP BY ALL),
s AS (
  SELECT *, sum(t) OVER (PARTITION BY feature ORDER BY value) AS ts, sum(l) OVER (PARTITION BY feature ORDER BY value) AS ls,
         sum(t) OVER (PARTITION BY feature) AS tn, sum(l) OVER (PARTITION BY feature) AS ln FROM c)
SELECT feature, CAST(max(tn) AS BIGINT) AS training_values, CAST(max(ln) AS BIGINT) AS live_values,
       sum(value * t) / nullif(max(tn), 0) AS training_mean, sum(value * l) / nullif(max(ln), 0) AS live_mean,
       max(abs(ts / tn - ls / ln)) AS distance
FROM s GROUP BY feature
