-- Scorer input vector of each battery's latest reading, defaults for absent values.
SELECT battery_id, time, seq,
       [coalesce(soc, 85.0), coalesce(soh, 95.0), coalesce(voltage, 380.0), coalesce(current, 100.0),
        coalesce(temperature, 32.0), coalesce(CAST(charge_cycles AS DOUBLE), 150.0),
        coalesce(power_consumption, 45000.0)] AS features
FROM (SELECT *, row_number() OVER (PARTITION BY battery_id ORDER BY time DESC, seq DESC) AS rn
      FROM readings) WHERE rn = 1
