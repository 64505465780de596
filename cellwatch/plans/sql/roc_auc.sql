-- NaN is tested on its text form: DuckDB can fold isnan() to false from file statistics.
-- Exact ROC AUC (ties count one half) of the rule-derived risk for the failure label, via mid-ranks.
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
  SELECT *, CASE WHEN (SELECT max(SoH) FROM t) > 1 THEN SoH / 100 ELSE SoH END AS soh_n FROM t),
l AS (
  SELECT sample_id, Failure_Probability,
         CASE WHEN Charge_Cycles IS NULL OR Battery_Temperature IS NULL OR soh_n IS NULL THEN NULL
              ELSE least(1.0, greatest(0.0, 0.4 * (1 - soh_n) + 0.3 * greatest(0.0, (Battery_Temperature - 35) / 45) + 0.3 * Charge_Cycles / 1000)) END AS risk
  FROM n),
p AS (SELECT risk, Failure_Probability AS y FROM l WHERE risk IS NOT NULL AND Failure_Probability IS NOT NULL),
r AS (SELECT *, (rank() OVER (ORDER BY risk) + count(*) OVER (PARTITION BY risk) - 1 + rank() OVER (ORDER BY risk)) / 2.0 AS midrank FROM p),
s AS (SELECT count(*) FILTER (WHERE y = 1) AS positives, count(*) FILTER (WHERE y <> 1) AS negatives,
             sum(midrank) FILTER (WHERE y = 1) AS rsum FROM r)
SELECT positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN (rsum - positives * (positives + 1) / 2.0) / (positives * negatives) END AS auc
FROM s
