-- NaN is tested on its text form: DuckDB can fold isnan() to false from file statistics.
-- Change of normalised health from the previous line of the battery, and per cycle.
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
  FROM t),
l AS (
  SELECT sample_id, soh_n - lag(soh_n) OVER w AS soh_change, chs_n - lag(chs_n) OVER w AS chs_change,
         Charge_Cycles - lag(Charge_Cycles) OVER w AS dc
  FROM n WINDOW w AS (PARTITION BY battery_id ORDER BY sample_id))
SELECT sample_id, soh_change, CASE WHEN dc = 0 THEN NULL ELSE soh_change / dc END AS soh_rate,
       chs_change, CASE WHEN dc = 0 THEN NULL ELSE chs_change / dc END AS chs_rate
FROM l
