-- NaN is tested on its text form: DuckDB can fold isnan() to false from file statistics.
-- Missing (NULL or NaN) counts per feature and target, only columns with gaps.
WITH m AS (
  SELECT 'SoC' AS column_name, count(*) FILTER (WHERE SoC IS NULL OR (lower(CAST(SoC AS VARCHAR)) IN ('nan', '-nan'))) AS missing,
         100.0 * count(*) FILTER (WHERE SoC IS NULL OR (lower(CAST(SoC AS VARCHAR)) IN ('nan', '-nan'))) / count(*) AS missing_pct FROM training_samples UNION ALL
  SELECT 'SoH' AS column_name, count(*) FILTER (WHERE SoH IS NULL OR (lower(CAST(SoH AS VARCHAR)) IN ('nan', '-nan'))) AS missing,
         100.0 * count(*) FILTER (WHERE SoH IS NULL OR (lower(CAST(SoH AS VARCHAR)) IN ('nan', '-nan'))) / count(*) AS missing_pct FROM training_samples UNION ALL
  SELECT 'Battery_Voltage' AS column_name, count(*) FILTER (WHERE Battery_Voltage IS NULL OR (lower(CAST(Battery_Voltage AS VARCHAR)) IN ('nan', '-nan'))) AS missing,
         100.0 * count(*) FILTER (WHERE Battery_Voltage IS NULL OR (lower(CAST(Battery_Voltage AS VARCHAR)) IN ('nan', '-nan'))) / count(*) AS missing_pct FROM training_samples UNION ALL
  SELECT 'Battery_Current' AS column_name, count(*) FILTER (WHERE Battery_Current IS NULL OR (lower(CAST(Battery_Current AS VARCHAR)) IN ('nan', '-nan'))) AS missing,
         100.0 * count(*) FILTER (WHERE Battery_Current IS NULL OR (lower(CAST(Battery_Current AS VARCHAR)) IN ('nan', '-nan'))) / count(*) AS missing_pct FROM training_samples UNION ALL
  SELECT 'Battery_Temperature' AS column_name, count(*) FILTER (WHERE Battery_Temperature IS NULL OR (lower(CAST(Battery_Temperature AS VARCHAR)) IN ('nan', '-nan'))) AS missing,
         100.0 * count(*) FILTER (WHERE Battery_Temperature IS NULL OR (lower(CAST(Battery_Temperature AS VARCHAR)) IN ('nan', '-nan'))) / count(*) AS missing_pct FROM training_samples UNION ALL
  SELECT 'Charge_Cycles' AS column_name, count(*) FILTER (WHERE Charge_Cycles IS NULL OR (lower(CAST(Charge_Cycles AS VARCHAR)) IN ('nan', '-nan'))) AS missing,
         100.0 * count(*) FILTER (WHERE Charge_Cycles IS NULL OR (lower(CAST(Charge_Cycles AS VARCHAR)) IN ('nan', '-nan'))) / count(*) AS missing_pct FROM training_samples UNION ALL
  SELECT 'Power_Consumption' AS column_name, count(*) FILTER (WHERE Power_Consumption IS NULL OR (lower(CAST(Power_Consumption AS VARCHAR)) IN ('nan', '-nan'))) AS missing,
         100.0 * count(*) FILTER (WHERE Power_Consumption IS NULL OR (lower(CAST(Power_Consumption AS VARCHAR)) IN ('nan', '-nan'))) / count(*) AS missing_pct FROM training_samples UNION ALL
  SELECT 'RUL' AS column_name, count(*) FILTER (WHERE RUL IS NULL OR (lower(CAST(RUL AS VARCHAR)) IN ('nan', '-nan'))) AS missing,
         100.0 * count(*) FILTER (WHERE RUL IS NULL OR (lower(CAST(RUL AS VARCHAR)) IN ('nan', '-nan'))) / count(*) AS missing_pct FROM training_samples UNION ALL
  SELECT 'Failure_Probability' AS column_name, count(*) FILTER (WHERE Failure_Probability IS NULL) AS missing,
         100.0 * count(*) FILTER (WHERE Failure_Probability IS NULL) / count(*) AS missing_pct FROM training_samples)
SELECT * FROM m WHERE missing > 0
