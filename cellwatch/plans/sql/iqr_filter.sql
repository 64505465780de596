-- NaN is tested on its text form: DuckDB can fold isnan() to false from file statistics.
-- Column-by-column interquartile filter, quartiles recomputed on the survivors each step.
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
s0 AS (SELECT * FROM t WHERE SoC BETWEEN (SELECT quantile_cont(SoC, 0.25) - 1.5 * (quantile_cont(SoC, 0.75) - quantile_cont(SoC, 0.25)) FROM t) AND (SELECT quantile_cont(SoC, 0.75) + 1.5 * (quantile_cont(SoC, 0.75) - quantile_cont(SoC, 0.25)) FROM t)),
s1 AS (SELECT * FROM s0 WHERE SoH BETWEEN (SELECT quantile_cont(SoH, 0.25) - 1.5 * (quantile_cont(SoH, 0.75) - quantile_cont(SoH, 0.25)) FROM s0) AND (SELECT quantile_cont(SoH, 0.75) + 1.5 * (quantile_cont(SoH, 0.75) - quantile_cont(SoH, 0.25)) FROM s0)),
s2 AS (SELECT * FROM s1 WHERE Battery_Voltage BETWEEN (SELECT quantile_cont(Battery_Voltage, 0.25) - 1.5 * (quantile_cont(Battery_Voltage, 0.75) - quantile_cont(Battery_Voltage, 0.25)) FROM s1) AND (SELECT quantile_cont(Battery_Voltage, 0.75) + 1.5 * (quantile_cont(Battery_Voltage, 0.75) - quantile_cont(Battery_Voltage, 0.25)) FROM s1)),
s3 AS (SELECT * FROM s2 WHERE Battery_Current BETWEEN (SELECT quantile_cont(Battery_Current, 0.25) - 1.5 * (quantile_cont(Battery_Current, 0.75) - quantile_cont(Battery_Current, 0.25)) FROM s2) AND (SELECT quantile_cont(Battery_Current, 0.75) + 1.5 * (quantile_cont(Battery_Current, 0.75) - quantile_cont(Battery_Current, 0.25)) FROM s2)),
s4 AS (SELECT * FROM s3 WHERE Battery_Temperature BETWEEN (SELECT quantile_cont(Battery_Temperature, 0.25) - 1.5 * (quantile_cont(Battery_Temperature, 0.75) - quantile_cont(Battery_Temperature, 0.25)) FROM s3) AND (SELECT quantile_cont(Battery_Temperature, 0.75) + 1.5 * (quantile_cont(Battery_Temperature, 0.75) - quantile_cont(Battery_Temperature, 0.25)) FROM s3)),
s5 AS (SELECT * FROM s4 WHERE Charge_Cycles BETWEEN (SELECT quantile_cont(Charge_Cycles, 0.25) - 1.5 * (quantile_cont(Charge_Cycles, 0.75) - quantile_cont(Charge_Cycles, 0.25)) FROM s4) AND (SELECT quantile_cont(Charge_Cycles, 0.75) + 1.5 * (quantile_cont(Charge_Cycles, 0.75) - quantile_cont(Charge_Cycles, 0.25)) FROM s4)),
s6 AS (SELECT * FROM s5 WHERE Power_Consumption BETWEEN (SELECT quantile_cont(Power_Consumption, 0.25) - 1.5 * (quantile_cont(Power_Consumption, 0.75) - quantile_cont(Power_Consumption, 0.25)) FROM s5) AND (SELECT quantile_cont(Power_Consumption, 0.75) + 1.5 * (quantile_cont(Power_Consumption, 0.75) - quantile_cont(Power_Consumption, 0.25)) FROM s5))
SELECT r.* FROM training_samples r WHERE r.sample_id IN (SELECT sample_id FROM s6)
