-- NaN is tested on its text form: DuckDB can fold isnan() to false from file statistics.
-- Count, mean, sample deviation, min, quartiles and max per base feature, 4 decimals.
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
SELECT 'SoC' AS feature, count(SoC) AS count, round(avg(SoC), 4) AS mean, round(stddev_samp(SoC), 4) AS std, round(min(SoC), 4) AS min, round(quantile_cont(SoC, 0.25), 4) AS p25, round(quantile_cont(SoC, 0.5), 4) AS p50, round(quantile_cont(SoC, 0.75), 4) AS p75, round(max(SoC), 4) AS max FROM t UNION ALL
SELECT 'SoH' AS feature, count(SoH) AS count, round(avg(SoH), 4) AS mean, round(stddev_samp(SoH), 4) AS std, round(min(SoH), 4) AS min, round(quantile_cont(SoH, 0.25), 4) AS p25, round(quantile_cont(SoH, 0.5), 4) AS p50, round(quantile_cont(SoH, 0.75), 4) AS p75, round(max(SoH), 4) AS max FROM t UNION ALL
SELECT 'Battery_Voltage' AS feature, count(Battery_Voltage) AS count, round(avg(Battery_Voltage), 4) AS mean, round(stddev_samp(Battery_Voltage), 4) AS std, round(min(Battery_Voltage), 4) AS min, round(quantile_cont(Battery_Voltage, 0.25), 4) AS p25, round(quantile_cont(Battery_Voltage, 0.5), 4) AS p50, round(quantile_cont(Battery_Voltage, 0.75), 4) AS p75, round(max(Battery_Voltage), 4) AS max FROM t UNION ALL
SELECT 'Battery_Current' AS feature, count(Battery_Current) AS count, round(avg(Battery_Current), 4) AS mean, round(stddev_samp(Battery_Current), 4) AS std, round(min(Battery_Current), 4) AS min, round(quantile_cont(Battery_Current, 0.25), 4) AS p25, round(quantile_cont(Battery_Current, 0.5), 4) AS p50, round(quantile_cont(Battery_Current, 0.75), 4) AS p75, round(max(Battery_Current), 4) AS max FROM t UNION ALL
SELECT 'Battery_Temperature' AS feature, count(Battery_Temperature) AS count, round(avg(Battery_Temperature), 4) AS mean, round(stddev_samp(Battery_Temperature), 4) AS std, round(min(Battery_Temperature), 4) AS min, round(quantile_cont(Battery_Temperature, 0.25), 4) AS p25, round(quantile_cont(Battery_Temperature, 0.5), 4) AS p50, round(quantile_cont(Battery_Temperature, 0.75), 4) AS p75, round(max(Battery_Temperature), 4) AS max FROM t UNION ALL
SELECT 'Charge_Cycles' AS feature, count(Charge_Cycles) AS count, round(avg(Charge_Cycles), 4) AS mean, round(stddev_samp(Charge_Cycles), 4) AS std, round(min(Charge_Cycles), 4) AS min, round(quantile_cont(Charge_Cycles, 0.25), 4) AS p25, round(quantile_cont(Charge_Cycles, 0.5), 4) AS p50, round(quantile_cont(Charge_Cycles, 0.75), 4) AS p75, round(max(Charge_Cycles), 4) AS max FROM t UNION ALL
SELECT 'Power_Consumption' AS feature, count(Power_Consumption) AS count, round(avg(Power_Consumption), 4) AS mean, round(stddev_samp(Power_Consumption), 4) AS std, round(min(Power_Consumption), 4) AS min, round(quantile_cont(Power_Consumption, 0.25), 4) AS p25, round(quantile_cont(Power_Consumption, 0.5), 4) AS p50, round(quantile_cont(Power_Consumption, 0.75), 4) AS p75, round(max(Power_Consumption), 4) AS max FROM t
