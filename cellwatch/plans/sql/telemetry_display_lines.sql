-- One text line per reading, measures rounded half away from zero to one decimal.
SELECT seq,
       'Battery: ' || coalesce(battery_id, 'N/A')
       || ' | SoC: ' || printf('%.1f', round(coalesce(soc, 0), 1) + 0.0)
       || '% | SoH: ' || printf('%.1f', round(coalesce(soh, 0), 1) + 0.0)
       || '% | Temp: ' || printf('%.1f', round(coalesce(temperature, 0), 1) + 0.0)
       || '°C | Voltage: ' || printf('%.1f', round(coalesce(voltage, 0), 1) + 0.0)
       || 'V | Current: ' || printf('%.1f', round(coalesce(current, 0), 1) + 0.0)
       || 'A | Cycles: ' || CAST(coalesce(charge_cycles, 0) AS VARCHAR) AS line
FROM readings
