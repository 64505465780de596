-- Final streamed state: newest reading per battery (time, then seq) with insert-time status.
SELECT battery_id, time, seq, soc, soh, voltage, current, temperature, charge_cycles, is_charging,
       CASE WHEN soc < 15 OR soh < 75 OR temperature > 60 THEN 'CRITICAL'
            WHEN soc < 30 OR soh < 85 OR temperature > 45 THEN 'WARNING' ELSE 'NORMAL' END AS status
FROM (SELECT *, row_number() OVER (PARTITION BY battery_id ORDER BY time DESC, seq DESC) AS rn FROM readings)
WHERE rn = 1
