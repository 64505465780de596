-- NaN is tested on its text form: DuckDB can fold isnan() to false from file statistics.
-- Mean and population deviation per base feature (divisor 1 when the deviation is 0).
WITH t AS (
  SELECT sample_id, battery_id,
         CASE WHEN (lower(CAST(SoC AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE SoC END AS SoC,
         CASE WHEN (lower(CAST(SoH AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE SoH END AS SoH,
         CASE WHEN (lower(CAST(Battery_Voltage AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE Battery_Voltage END AS Battery_Voltage,
         CASE WHEN (lower(CAST(Battery_Current AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE Battery_Current END AS Battery_Current,
         CASE WHEN (lower(CAST(Battery_Temperature AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE Battery_Temperature END AS Battery_Temperature,
         CASE WHEN (lower(CAST(Charge_Cycles AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE Charge_Cycles END AS Charge_Cycles,
         CASE WHEN (lower(CAST(Power_Consumption AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE Power_Consumption END AS Power_Consumption,
         CASE WHEN (lower(CAST(Component_Health_Score AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE Component_Health_Score END AS Component_Health_Score,
         CASE WHEN (lower(CAST(Ambient_Temperature AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE Ambient_Temperature END AS Ambient_Temperature,
         CASE WHEN (lower(CAST(RUL AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE RUL END AS RUL,
         Failure_Probability
  FROM training_samples)
SELECT 'SoC' AS feature, avg(SoC) AS mean, stddev_pop(SoC) AS std, CASE WHEN stddev_pop(SoC) = 0 THEN 1.0 ELSE stddev_pop(SoC) END AS divisor FROM t UNION ALL
SELECT 'SoH' AS feature, avg(SoH) AS mean, stddev_pop(SoH) AS std, CASE WHEN stddev_pop(SoH) = 0 THEN 1.0 ELSE stddev_pop(SoH) END AS divisor FROM t UNION ALL
SELECT 'Battery_Voltage' AS feature, avg(Battery_Voltage) AS mean, stddev_pop(Battery_Voltage) AS std, CASE WHEN stddev_pop(Battery_Voltage) = 0 THEN 1.0 ELSE stddev_pop(Battery_Voltage) END AS divisor FROM t UNION ALL
SELECT 'Battery_Current' AS feature, avg(Battery_Current) AS mean, stddev_pop(Battery_Current) AS std, CASE WHEN stddev_pop(Battery_Current) = 0 THEN 1.0 ELSE stddev_pop(Battery_Current) END AS divisor FROM t UNION ALL
SELECT 'Battery_Temperature' AS feature, avg(Battery_Temperature) AS mean, stddev_pop(Battery_Temperature) AS std, CASE WHEN stddev_pop(Battery_Temperature) = 0 THEN 1.0 ELSE stddev_pop(Battery_Temperature) END AS divisor FROM t UNION ALL
SELECT 'Charge_Cycles' AS feature, avg(Charge_Cycles) AS mean, stddev_pop(Charge_Cycles) AS std, CASE WHEN stddev_pop(Charge_Cycles) = 0 THEN 1.0 ELSE stddev_pop(Charge_Cycles) END AS divisor FROM t UNION ALL
SELECT 'Power_Consumption' AS feature, avg(Power_Consumption) AS mean, stddev_pop(Power_Consumption) AS std, CASE WHEN stddev_pop(Power_Consumption) = 0 THEN 1.0 ELSE stddev_pop(Power_Consumption) END AS divisor FROM t
