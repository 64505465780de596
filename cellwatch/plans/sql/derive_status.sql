-- Insert-time status of every reading (no prediction at insert).
SELECT seq,
       CASE WHEN soc < 15 OR soh < 75 OR temperature > 60 THEN 'CRITICAL'
            WHEN soc < 30 OR soh < 85 OR temperature > 45 THEN 'WARNING'
            ELSE 'NORMAL' END AS status
FROM readings
