-- Every failure compared with every battery.
WITH b AS (
  SELECT battery_id, min(Charge_Cycles) AS entry, min(Charge_Cycles) FILTER (Failure_Probability = 1) AS failure,
         max(Charge_Cycles) AS last
  FROM training_samples WHERE Charge_Cycles BETWEEN 0 AND 10000 GROUP BY 1),
f AS (
  SELECT c.failure AS charge_cycles, count(*) AS at_risk, count(*) FILTER (b.failure = c.failure) AS failures
  FROM (SELECT DISTINCT failure FROM b WHERE failure IS NOT NULL) c
  JOIN b ON b.entry <= c.failure AND c.failure <= coalesce(b.failure, b.last) GROUP BY 1)
SELECT *, sum(failures / at_risk) OVER (ORDER BY charge_cycles) AS cumulative_hazard,
       exp(-sum(failures / at_risk) OVER (ORDER BY charge_cycles)) AS survival
FROM f
