-- Measures of every reading on 2025-06-30 (bounds inclusive), oldest first.
SELECT seq, time, battery_id, soc, soh, voltage, current, temperature
FROM readings
WHERE time BETWEEN TIMESTAMPTZ '2025-06-30 00:00:00+00' AND TIMESTAMPTZ '2025-07-01 00:00:00+00'
ORDER BY time, seq
