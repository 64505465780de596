-- NaN is tested on its text form: DuckDB can fold isnan() to false from file statistics.
-- Per-battery forward fill then leading back fill of every training column.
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
n AS (
  SELECT *, CASE WHEN (SELECT max(SoH) FROM t) > 1 THEN SoH / 100 ELSE SoH END AS soh_n,
         CASE WHEN (SELECT max(Component_Health_Score) FROM t) > 1 THEN Component_Health_Score / 100
              ELSE Component_Health_Score END AS chs_n
  FROM t)
SELECT sample_id, battery_id,
  coalesce(last_value(SoC IGNORE NULLS) OVER w, first_value(SoC IGNORE NULLS) OVER wa) AS SoC,
  coalesce(last_value(SoH IGNORE NULLS) OVER w, first_value(SoH IGNORE NULLS) OVER wa) AS SoH,
  coalesce(last_value(Battery_Voltage IGNORE NULLS) OVER w, first_value(Battery_Voltage IGNORE NULLS) OVER wa) AS Battery_Voltage,
  coalesce(last_value(Battery_Current IGNORE NULLS) OVER w, first_value(Battery_Current IGNORE NULLS) OVER wa) AS Battery_Current,
  coalesce(last_value(Battery_Temperature IGNORE NULLS) OVER w, first_value(Battery_Temperature IGNORE NULLS) OVER wa) AS Battery_Temperature,
  coalesce(last_value(Charge_Cycles IGNORE NULLS) OVER w, first_value(Charge_Cycles IGNORE NULLS) OVER wa) AS Charge_Cycles,
  coalesce(last_value(Power_Consumption IGNORE NULLS) OVER w, first_value(Power_Consumption IGNORE NULLS) OVER wa) AS Power_Consumption,
  coalesce(last_value(Component_Health_Score IGNORE NULLS) OVER w, first_value(Component_Health_Score IGNORE NULLS) OVER wa) AS Component_Health_Score,
  coalesce(last_value(Ambient_Temperature IGNORE NULLS) OVER w, first_value(Ambient_Temperature IGNORE NULLS) OVER wa) AS Ambient_Temperature,
  coalesce(last_value(RUL IGNORE NULLS) OVER w, first_value(RUL IGNORE NULLS) OVER wa) AS RUL,
  coalesce(last_value(Failure_Probability IGNORE NULLS) OVER w, first_value(Failure_Probability IGNORE NULLS) OVER wa) AS Failure_Probability
FROM t
WINDOW w AS (PARTITION BY battery_id ORDER BY sample_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       wa AS (PARTITION BY battery_id ORDER BY sample_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
