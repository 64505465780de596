-- Lines per failure class, share of labelled lines, and negatives/positives weight.
WITH c AS (
  SELECT Failure_Probability AS failure_class, count(*) AS samples
  FROM training_samples WHERE Failure_Probability IS NOT NULL GROUP BY 1)
SELECT failure_class, samples, samples / (SELECT sum(samples) FROM c) AS share,
       CAST(coalesce((SELECT sum(samples) FROM c WHERE failure_class = 0), 0) AS DOUBLE)
         / (SELECT sum(samples) FROM c WHERE failure_class = 1) AS pos_weight
FROM c
