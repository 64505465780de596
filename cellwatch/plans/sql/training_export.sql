-- Readings as training lines, one for each battery and quarter of an hour, numbered by battery and time.
WITH once AS (
  SELECT DISTINCT * EXCLUDE (seq, created_at) FROM readings
  WHERE time >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND time < TIMESTAMPTZ '2025-07-01 00:00:00+00'
    AND soc BETWEEN 0 AND 100 AND soh BETWEEN 0 AND 100 AND temperature BETWEEN -40 AND 100
    AND coalesce(lower(concat_ws(' ', soc, soh, voltage, current, temperature, power_consumption)), '') NOT LIKE '%nan%'),
lines AS (
  SELECT battery_id, time_bucket(INTERVAL 15 MINUTE, time) AS recorded_at, avg(soc) / 100 AS SoC_, avg(soh) / 100 AS SoH_,
         avg(voltage) AS v, avg(current) AS a, avg(temperature) AS t, CAST(max(charge_cycles) AS DOUBLE) AS c,
         avg(power_consumption) / 1000 AS p
  FROM once GROUP BY ALL)
SELECT row_number() OVER (ORDER BY battery_id, recorded_at) AS sample_id, battery_id, recorded_at, SoC_ AS SoC, SoH_ AS SoH, v AS Battery_Voltage, a AS Battery_Current,
       t AS Battery_Temperature, c AS Charge_Cycles, p AS Power_Consumption,
       CASE WHEN c IS NOT NULL THEN least(1000.0, greatest(0.0, (1000 - c) * SoH_ * (1 - 0.2 * greatest(0.0, (t - 45) / 15)))) END AS RUL,
       CASE WHEN c IS NOT NULL THEN CAST(least(1.0, greatest(0.0, 0.4 * (1 - SoH_) + 0.3 * greatest(0.0, (t - 35) / 45) + 0.3 * c / 1000)) > 0.5 AS BIGINT) END AS Failure_Probability
FROM lines
