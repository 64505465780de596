-- Every prediction compared with all readings of its battery.
WITH s AS (SELECT DISTINCT score_id, battery_id, scored_at, reading_time FROM scores)
SELECT s.score_id, s.battery_id, s.scored_at, arg_max(r.seq, (r.time, r.seq)) AS seq, arg_max(r.soc, (r.time, r.seq)) AS soc,
       arg_max(r.soh, (r.time, r.seq)) AS soh, arg_max(r.temperature, (r.time, r.seq)) AS temperature,
       arg_max(r.charge_cycles, (r.time, r.seq)) AS charge_cycles,
       count(r.seq) FILTER (r.time > s.reading_time - INTERVAL 24 HOUR) AS readings_24h,
       avg(r.temperature) FILTER (r.time > s.reading_time - INTERVAL 24 HOUR) AS avg_temperature_24h,
       max(r.temperature) FILTER (r.time > s.reading_time - INTERVAL 24 HOUR) AS max_temperature_24h,
       avg(r.power_consumption) FILTER (r.time > s.reading_time - INTERVAL 24 HOUR) AS avg_power_24h
FROM s LEFT JOIN readings r ON r.battery_id = s.battery_id AND r.created_at <= s.scored_at AND r.time <= s.reading_time
GROUP BY ALL
