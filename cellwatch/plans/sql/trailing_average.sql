-- Mean temperature and count over (t - 1 hour, t] of the same battery at every reading.
SELECT seq,
       avg(temperature) OVER w AS avg_temperature_1h,
       count(*) OVER w AS readings_1h
FROM readings
WINDOW w AS (PARTITION BY battery_id ORDER BY epoch_us(time)
             RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
