-- Per battery and metric in June 2025: last value, last non-null value, mean and maximum.
WITH pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id, reading_time
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM scores) WHERE rn = 1),
s AS (
  SELECT r.battery_id, r.time, r.seq, r.soc, r.soh, r.temperature, r.voltage, r.current,
         p.rul_prediction, p.failure_probability
  FROM readings r LEFT JOIN pick p ON p.battery_id = r.battery_id AND p.reading_time = r.time
  WHERE r.time BETWEEN TIMESTAMPTZ '2025-06-01 00:00:00+00' AND TIMESTAMPTZ '2025-07-01 00:00:00+00'),
u AS (
  SELECT battery_id, time, seq, 'soc' AS metric, soc AS value FROM s
  UNION ALL SELECT battery_id, time, seq, 'soh', soh FROM s
  UNION ALL SELECT battery_id, time, seq, 'temperature', temperature FROM s
  UNION ALL SELECT battery_id, time, seq, 'voltage', voltage FROM s
  UNION ALL SELECT battery_id, time, seq, 'current', current FROM s
  UNION ALL SELECT battery_id, time, seq, 'rul_prediction', rul_prediction FROM s
  UNION ALL SELECT battery_id, time, seq, 'failure_probability', failure_probability FROM s),
o AS (
  SELECT *, row_number() OVER (PARTITION BY battery_id, metric ORDER BY time DESC, seq DESC) AS rn_all,
         row_number() OVER (PARTITION BY battery_id, metric
                            ORDER BY (value IS NULL), time DESC, seq DESC) AS rn_nn
  FROM u)
SELECT battery_id, metric,
       max(CASE WHEN rn_all = 1 THEN value END) AS last_value,
       max(CASE WHEN rn_nn = 1 AND value IS NOT NULL THEN value END) AS last_non_null,
       avg(value) AS mean_value, max(value) AS max_value
FROM o GROUP BY battery_id, metric
