-- NaN is tested on its text form: DuckDB can fold isnan() to false from file statistics.
-- Median and interquartile range per model feature (divisor 1 when the range is 0).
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
SELECT 'SoH' AS feature, quantile_cont(SoH, 0.5) AS median, quantile_cont(SoH, 0.75) - quantile_cont(SoH, 0.25) AS iqr, CASE WHEN quantile_cont(SoH, 0.75) - quantile_cont(SoH, 0.25) = 0 THEN 1.0 ELSE quantile_cont(SoH, 0.75) - quantile_cont(SoH, 0.25) END AS divisor FROM t UNION ALL
SELECT 'Battery_Temperature' AS feature, quantile_cont(Battery_Temperature, 0.5) AS median, quantile_cont(Battery_Temperature, 0.75) - quantile_cont(Battery_Temperature, 0.25) AS iqr, CASE WHEN quantile_cont(Battery_Temperature, 0.75) - quantile_cont(Battery_Temperature, 0.25) = 0 THEN 1.0 ELSE quantile_cont(Battery_Temperature, 0.75) - quantile_cont(Battery_Temperature, 0.25) END AS divisor FROM t UNION ALL
SELECT 'Charge_Cycles' AS feature, quantile_cont(Charge_Cycles, 0.5) AS median, quantile_cont(Charge_Cycles, 0.75) - quantile_cont(Charge_Cycles, 0.25) AS iqr, CASE WHEN quantile_cont(Charge_Cycles, 0.75) - quantile_cont(Charge_Cycles, 0.25) = 0 THEN 1.0 ELSE quantile_cont(Charge_Cycles, 0.75) - quantile_cont(Charge_Cycles, 0.25) END AS divisor FROM t UNION ALL
SELECT 'Battery_Voltage' AS feature, quantile_cont(Battery_Voltage, 0.5) AS median, quantile_cont(Battery_Voltage, 0.75) - quantile_cont(Battery_Voltage, 0.25) AS iqr, CASE WHEN quantile_cont(Battery_Voltage, 0.75) - quantile_cont(Battery_Voltage, 0.25) = 0 THEN 1.0 ELSE quantile_cont(Battery_Voltage, 0.75) - quantile_cont(Battery_Voltage, 0.25) END AS divisor FROM t UNION ALL
SELECT 'Battery_Current' AS feature, quantile_cont(Battery_Current, 0.5) AS median, quantile_cont(Battery_Current, 0.75) - quantile_cont(Battery_Current, 0.25) AS iqr, CASE WHEN quantile_cont(Battery_Current, 0.75) - quantile_cont(Battery_Current, 0.25) = 0 THEN 1.0 ELSE quantile_cont(Battery_Current, 0.75) - quantile_cont(Battery_Current, 0.25) END AS divisor FROM t UNION ALL
SELECT 'Power_Consumption' AS feature, quantile_cont(Power_Consumption, 0.5) AS median, quantile_cont(Power_Consumption, 0.75) - quantile_cont(Power_Consumption, 0.25) AS iqr, CASE WHEN quantile_cont(Power_Consumption, 0.75) - quantile_cont(Power_Consumption, 0.25) = 0 THEN 1.0 ELSE quantile_cont(Power_Consumption, 0.75) - quantile_cont(Power_Consumption, 0.25) END AS divisor FROM t UNION ALL
SELECT 'Component_Health_Score' AS feature, quantile_cont(Component_Health_Score, 0.5) AS median, quantile_cont(Component_Health_Score, 0.75) - quantile_cont(Component_Health_Score, 0.25) AS iqr, CASE WHEN quantile_cont(Component_Health_Score, 0.75) - quantile_cont(Component_Health_Score, 0.25) = 0 THEN 1.0 ELSE quantile_cont(Component_Health_Score, 0.75) - quantile_cont(Component_Health_Score, 0.25) END AS divisor FROM t
