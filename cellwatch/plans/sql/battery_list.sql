-- Distinct battery ids with their number.
SELECT battery_id, (SELECT count(DISTINCT battery_id) FROM readings) AS battery_count
FROM (SELECT DISTINCT battery_id FROM readings)
ORDER BY battery_id
