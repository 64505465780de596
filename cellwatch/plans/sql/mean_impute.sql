-- NaN is tested on its text form: DuckDB can fold isnan() to false from file statistics.
-- Missing features and targets replaced by the file-wide column mean.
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
SELECT sample_id,
  coalesce(CAST(SoC AS DOUBLE), (SELECT avg(SoC) FROM t)) AS SoC,
  coalesce(CAST(SoH AS DOUBLE), (SELECT avg(SoH) FROM t)) AS SoH,
  coalesce(CAST(Battery_Voltage AS DOUBLE), (SELECT avg(Battery_Voltage) FROM t)) AS Battery_Voltage,
  coalesce(CAST(Battery_Current AS DOUBLE), (SELECT avg(Battery_Current) FROM t)) AS Battery_Current,
  coalesce(CAST(Battery_Temperature AS DOUBLE), (SELECT avg(Battery_Temperature) FROM t)) AS Battery_Temperature,
  coalesce(CAST(Charge_Cycles AS DOUBLE), (SELECT avg(Charge_Cycles) FROM t)) AS Charge_Cycles,
  coalesce(CAST(Power_Consumption AS DOUBLE), (SELECT avg(Power_Consumption) FROM t)) AS Power_Consumption,
  coalesce(CAST(RUL AS DOUBLE), (SELECT avg(RUL) FROM t)) AS RUL,
  coalesce(CAST(Failure_Probability AS DOUBLE), (SELECT avg(Failure_Probability) FROM t)) AS Failure_Probability
FROM t
