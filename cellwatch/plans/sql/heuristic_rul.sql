-- NaN is tested on its text form: DuckDB can fold isnan() to false from file statistics.
-- Heuristic remaining-life estimates and the cycle-temperature impact feature.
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
f AS (
  SELECT sample_id, battery_id,
    coalesce(last_value(soh_n IGNORE NULLS) OVER w, first_value(soh_n IGNORE NULLS) OVER wa) AS soh_n,
    coalesce(last_value(chs_n IGNORE NULLS) OVER w, first_value(chs_n IGNORE NULLS) OVER wa) AS chs_n,
    coalesce(last_value(Battery_Temperature IGNORE NULLS) OVER w, first_value(Battery_Temperature IGNORE NULLS) OVER wa) AS Battery_Temperature,
    coalesce(last_value(Battery_Voltage IGNORE NULLS) OVER w, first_value(Battery_Voltage IGNORE NULLS) OVER wa) AS Battery_Voltage,
    coalesce(last_value(Battery_Current IGNORE NULLS) OVER w, first_value(Battery_Current IGNORE NULLS) OVER wa) AS Battery_Current,
    coalesce(last_value(Charge_Cycles IGNORE NULLS) OVER w, first_value(Charge_Cycles IGNORE NULLS) OVER wa) AS Charge_Cycles
  FROM n
  WINDOW w AS (PARTITION BY battery_id ORDER BY sample_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wa AS (PARTITION BY battery_id ORDER BY sample_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
z AS (
  SELECT *,
    CASE WHEN stddev_samp(Battery_Temperature) OVER b = 0 OR stddev_samp(Battery_Voltage) OVER b = 0
              OR stddev_samp(Battery_Current) OVER b = 0 THEN NULL
         ELSE (abs((Battery_Temperature - avg(Battery_Temperature) OVER b) / stddev_samp(Battery_Temperature) OVER b)
             + abs((Battery_Voltage - avg(Battery_Voltage) OVER b) / stddev_samp(Battery_Voltage) OVER b)
             + abs((Battery_Current - avg(Battery_Current) OVER b) / stddev_samp(Battery_Current) OVER b)) / 3 END AS stress_score
  FROM f WINDOW b AS (PARTITION BY battery_id)),
s AS (
  SELECT *, CASE WHEN stress_score IS NULL THEN NULL
                 ELSE sum(stress_score) OVER (PARTITION BY battery_id ORDER BY sample_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cumulative_stress
  FROM z),
h AS (
  SELECT *, soh_n * chs_n AS overall,
         max(Charge_Cycles) OVER b AS cmax, avg(Battery_Temperature) OVER b AS mean_t,
         first_value(soh_n * chs_n) OVER (PARTITION BY battery_id ORDER BY sample_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_overall,
         max(cumulative_stress) OVER b AS max_cum
  FROM s WINDOW b AS (PARTITION BY battery_id))
SELECT sample_id,
       CASE WHEN mean_t = 0 THEN NULL ELSE Charge_Cycles * Battery_Temperature / mean_t END AS cycle_temperature_impact,
       CASE WHEN first_overall = 0 THEN NULL ELSE overall / first_overall END * (cmax - Charge_Cycles) AS health_based_rul,
       (1 - CASE WHEN max_cum = 0 THEN NULL ELSE cumulative_stress / max_cum END) * (cmax - Charge_Cycles) AS stress_based_rul,
       (45 - Battery_Temperature) / 45 * (cmax - Charge_Cycles) AS temp_based_rul
FROM h
