-- NaN is tested on its text form: DuckDB can fold isnan() to false from file statistics.
-- Lines with every model feature and target present (NaN counts as missing).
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
SELECT r.* FROM training_samples r JOIN t USING (sample_id)
WHERE t.SoH IS NOT NULL AND t.Battery_Temperature IS NOT NULL AND t.Charge_Cycles IS NOT NULL
  AND t.Battery_Voltage IS NOT NULL AND t.Battery_Current IS NOT NULL AND t.Power_Consumption IS NOT NULL
  AND t.Component_Health_Score IS NOT NULL AND t.RUL IS NOT NULL AND t.Failure_Probability IS NOT NULL
