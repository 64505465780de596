-- Per battery, its 100 newest readings with actual and predicted values (actual when missing).
WITH pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id, reading_time
                                 ORDER BY scored_at DESC, score_id DESC) AS rn
    FROM scores) WHERE rn = 1),
top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY battery_id ORDER BY time DESC, seq DESC) AS rn
    FROM readings) WHERE rn <= 100)
SELECT t.seq, t.battery_id, t.time AS timestamp, t.soc AS actual_soc, t.soh AS actual_soh,
       coalesce(p.soh_prediction, t.soh) AS predicted_soh, t.temperature AS actual_temp,
       coalesce(p.temperature_prediction, t.temperature) AS predicted_temp,
       greatest(0.0, trunc(1000.0 - t.charge_cycles - 5 * (100 - t.soh))) AS actual_rul,
       coalesce(p.rul_prediction, greatest(0.0, trunc(1000.0 - t.charge_cycles - 5 * (100 - t.soh)))) AS predicted_rul
FROM top t LEFT JOIN pick p ON p.battery_id = t.battery_id AND p.reading_time = t.time
ORDER BY t.time, t.seq
