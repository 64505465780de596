-- Compaction changes no row: the compacted table equals the readings table.
SELECT seq, battery_id, time, soc, soh, voltage, current, temperature, charge_cycles,
       power_consumption, is_charging, created_at
FROM readings
