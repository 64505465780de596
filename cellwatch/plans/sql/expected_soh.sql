-- Forecast and age-expected SoH per reading, and the gap to the expected curve.
SELECT seq,
       greatest(70.0, soh - 0.5 * charge_cycles / 1000) AS soh_forecast,
       greatest(70.0, 100 - 0.01 * charge_cycles) AS soh_expected_fast,
       greatest(70.0, 100 - 0.008 * charge_cycles) AS soh_expected_slow,
       least(100.0, greatest(60.0, 100 * (1 - pow(charge_cycles / 1000, 1.2)))) AS soh_expected_curve,
       soh - least(100.0, greatest(60.0, 100 * (1 - pow(charge_cycles / 1000, 1.2)))) AS soh_gap
FROM readings
