-- Per battery and UTC day of reading time: stored rows and rows with each sensor fault.
SELECT battery_id, CAST(time AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS readings,
       CAST(sum(CASE WHEN temperature IN (137.5, -55.0) THEN 1 ELSE 0 END) AS BIGINT) AS temperature_faults,
       CAST(sum(CASE WHEN voltage = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_voltage,
       CAST(sum(CASE WHEN power_consumption = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_power,
       CAST(sum(CASE WHEN soc > 100 THEN 1 ELSE 0 END) AS BIGINT) AS soc_over_100,
       CAST(sum(CASE WHEN soh > 100 THEN 1 ELSE 0 END) AS BIGINT) AS soh_over_100,
       CAST(sum(CASE WHEN temperature IN (137.5, -55.0) OR voltage = 0 OR power_consumption = 0
                          OR soc > 100 OR soh > 100 THEN 1 ELSE 0 END) AS BIGINT) AS faulty_readings,
       sum(CASE WHEN temperature IN (137.5, -55.0) OR voltage = 0 OR power_consumption = 0
                     OR soc > 100 OR soh > 100 THEN 1 ELSE 0 END) / count(*) AS fault_share
FROM readings
GROUP BY battery_id, CAST(time AS DATE)
