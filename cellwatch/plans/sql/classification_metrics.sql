-- NaN is tested on its text form: DuckDB can fold isnan() to false from file statistics.
-- Confusion counts and metrics of the rule-derived failure class (risk > 0.5) against the label.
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
c AS (
  SELECT count(*) FILTER (WHERE risk > 0.5 AND Failure_Probability = 1) AS tp,
         count(*) FILTER (WHERE risk > 0.5 AND Failure_Probability <> 1) AS fp,
         count(*) FILTER (WHERE NOT risk > 0.5 AND Failure_Probability = 1) AS fn,
         count(*) FILTER (WHERE NOT risk > 0.5 AND Failure_Probability <> 1) AS tn
  FROM l WHERE risk IS NOT NULL AND Failure_Probability IS NOT NULL),
m AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT tp, fp, fn, tn, CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
       precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
