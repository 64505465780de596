-- Per battery: stored rows, rows repeating an earlier insert (same battery, time and
-- measures, larger seq), and the delay from the first insert's acceptance to each copy's.
WITH marked AS (
  SELECT battery_id, seq,
         epoch_us(created_at) - epoch_us(first_value(created_at) OVER (
           PARTITION BY battery_id, time, soc, soh, voltage, current, temperature, charge_cycles,
                        power_consumption, is_charging ORDER BY seq)) AS delay_us,
         row_number() OVER (
           PARTITION BY battery_id, time, soc, soh, voltage, current, temperature, charge_cycles,
                        power_consumption, is_charging ORDER BY seq) AS k
  FROM readings)
SELECT battery_id,
       CAST(count(*) AS BIGINT) AS readings,
       CAST(count(*) FILTER (WHERE k > 1) AS BIGINT) AS copies,
       count(*) FILTER (WHERE k > 1) / count(*) AS copy_share,
       avg(delay_us / 1e6) FILTER (WHERE k > 1) AS mean_copy_delay_s,
       max(delay_us / 1e6) FILTER (WHERE k > 1) AS max_copy_delay_s
FROM marked
GROUP BY battery_id
