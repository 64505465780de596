-- NaN is tested on its text form: DuckDB can fold isnan() to false from file statistics.
-- Per range rule: observed extremes and the lines whose first broken rule it is.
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
  FROM training_samples),
v AS (
  SELECT 100 * SoH AS soh, Battery_Temperature, Battery_Voltage, Battery_Current,
         1000 * Power_Consumption AS power, Charge_Cycles, Component_Health_Score
  FROM t),
f AS (
  SELECT *, CASE
    WHEN NOT coalesce(soh BETWEEN 0 AND 100, false) THEN 'soh'
    WHEN NOT coalesce(Battery_Temperature BETWEEN -40 AND 85, false) THEN 'Battery_Temperature'
    WHEN NOT coalesce(Battery_Voltage BETWEEN 0 AND 1000, false) THEN 'Battery_Voltage'
    WHEN NOT coalesce(Battery_Current BETWEEN -1000 AND 1000, false) THEN 'Battery_Current'
    WHEN NOT coalesce(power BETWEEN 0 AND 100000, false) THEN 'power'
    WHEN NOT coalesce(Charge_Cycles BETWEEN 0 AND 10000, false) THEN 'Charge_Cycles'
    WHEN NOT coalesce(Component_Health_Score BETWEEN 0 AND 100, false) THEN 'Component_Health_Score'
  END AS first_rule FROM v)
SELECT 'soh' AS column_name, min(soh) AS observed_min, max(soh) AS observed_max, count(*) FILTER (WHERE first_rule = 'soh') AS violations, min(soh) FILTER (WHERE first_rule = 'soh') AS violation_min, max(soh) FILTER (WHERE first_rule = 'soh') AS violation_max FROM f UNION ALL
SELECT 'Battery_Temperature' AS column_name, min(Battery_Temperature) AS observed_min, max(Battery_Temperature) AS observed_max, count(*) FILTER (WHERE first_rule = 'Battery_Temperature') AS violations, min(Battery_Temperature) FILTER (WHERE first_rule = 'Battery_Temperature') AS violation_min, max(Battery_Temperature) FILTER (WHERE first_rule = 'Battery_Temperature') AS violation_max FROM f UNION ALL
SELECT 'Battery_Voltage' AS column_name, min(Battery_Voltage) AS observed_min, max(Battery_Voltage) AS observed_max, count(*) FILTER (WHERE first_rule = 'Battery_Voltage') AS violations, min(Battery_Voltage) FILTER (WHERE first_rule = 'Battery_Voltage') AS violation_min, max(Battery_Voltage) FILTER (WHERE first_rule = 'Battery_Voltage') AS violation_max FROM f UNION ALL
SELECT 'Battery_Current' AS column_name, min(Battery_Current) AS observed_min, max(Battery_Current) AS observed_max, count(*) FILTER (WHERE first_rule = 'Battery_Current') AS violations, min(Battery_Current) FILTER (WHERE first_rule = 'Battery_Current') AS violation_min, max(Battery_Current) FILTER (WHERE first_rule = 'Battery_Current') AS violation_max FROM f UNION ALL
SELECT 'power' AS column_name, min(power) AS observed_min, max(power) AS observed_max, count(*) FILTER (WHERE first_rule = 'power') AS violations, min(power) FILTER (WHERE first_rule = 'power') AS violation_min, max(power) FILTER (WHERE first_rule = 'power') AS violation_max FROM f UNION ALL
SELECT 'Charge_Cycles' AS column_name, min(Charge_Cycles) AS observed_min, max(Charge_Cycles) AS observed_max, count(*) FILTER (WHERE first_rule = 'Charge_Cycles') AS violations, min(Charge_Cycles) FILTER (WHERE first_rule = 'Charge_Cycles') AS violation_min, max(Charge_Cycles) FILTER (WHERE first_rule = 'Charge_Cycles') AS violation_max FROM f UNION ALL
SELECT 'Component_Health_Score' AS column_name, min(Component_Health_Score) AS observed_min, max(Component_Health_Score) AS observed_max, count(*) FILTER (WHERE first_rule = 'Component_Health_Score') AS violations, min(Component_Health_Score) FILTER (WHERE first_rule = 'Component_Health_Score') AS violation_min, max(Component_Health_Score) FILTER (WHERE first_rule = 'Component_Health_Score') AS violation_max FROM f
