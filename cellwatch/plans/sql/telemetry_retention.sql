-- Readings kept by the 30-day retention policy at 2025-07-01.
SELECT seq, battery_id, time, soc, soh, voltage, current, temperature, charge_cycles,
       power_consumption, is_charging, created_at
FROM readings
WHERE time >= TIMESTAMPTZ '2025-07-01 00:00:00+00' - INTERVAL 30 DAY
