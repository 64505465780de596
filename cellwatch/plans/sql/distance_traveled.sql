-- Running distance per vehicle from speed times seconds since its previous sample.
WITH s AS (SELECT DISTINCT ON (signal_id) * FROM drive_signals),
d AS (
  SELECT *, coalesce(driving_speed * (epoch_us(time) - epoch_us(lag(time) OVER w)) / 1e6 / 3600, 0) AS step
  FROM s WINDOW w AS (PARTITION BY battery_id ORDER BY time, signal_id))
SELECT signal_id, battery_id, time,
       sum(step) OVER (PARTITION BY battery_id ORDER BY time, signal_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS distance_km
FROM d
