-- NaN is tested on its text form: DuckDB can fold isnan() to false from file statistics.
-- Validation flag per reading: required fields present, SoC/SoH in [0,100], temperature in [-40,100].
SELECT seq,
       coalesce(battery_id IS NOT NULL AND time IS NOT NULL AND soc IS NOT NULL AND NOT (lower(CAST(soc AS VARCHAR)) IN ('nan', '-nan'))
                AND soh IS NOT NULL AND NOT (lower(CAST(soh AS VARCHAR)) IN ('nan', '-nan')) AND voltage IS NOT NULL AND NOT (lower(CAST(voltage AS VARCHAR)) IN ('nan', '-nan'))
                AND current IS NOT NULL AND NOT (lower(CAST(current AS VARCHAR)) IN ('nan', '-nan')) AND temperature IS NOT NULL
                AND NOT (lower(CAST(temperature AS VARCHAR)) IN ('nan', '-nan')) AND charge_cycles IS NOT NULL
                AND soc BETWEEN 0 AND 100 AND soh BETWEEN 0 AND 100
                AND temperature BETWEEN -40 AND 100, false) AS valid
FROM readings
