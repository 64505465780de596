-- NaN is tested on its text form: DuckDB can fold isnan() to false from file statistics.
-- Training export in canonical names and units, NaN as NULL.
SELECT sample_id, battery_id,
       100 * CASE WHEN (lower(CAST(SoC AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE SoC END AS soc,
       100 * CASE WHEN (lower(CAST(SoH AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE SoH END AS soh,
       CASE WHEN (lower(CAST(Battery_Voltage AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE Battery_Voltage END AS voltage,
       CASE WHEN (lower(CAST(Battery_Current AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE Battery_Current END AS current,
       CASE WHEN (lower(CAST(Battery_Temperature AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE Battery_Temperature END AS temperature,
       CASE WHEN (lower(CAST(Charge_Cycles AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE Charge_Cycles END AS charge_cycles,
       1000 * CASE WHEN (lower(CAST(Power_Consumption AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE Power_Consumption END AS power_consumption,
       CASE WHEN (lower(CAST(Component_Health_Score AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE Component_Health_Score END AS component_health_score,
       CASE WHEN (lower(CAST(Ambient_Temperature AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE Ambient_Temperature END AS ambient_temperature,
       CASE WHEN (lower(CAST(RUL AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE RUL END AS rul,
       Failure_Probability AS failure_class
FROM training_samples
