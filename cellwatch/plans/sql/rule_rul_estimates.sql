-- Rule-based remaining life per reading: linear, health-adjusted, SoH-based and non-linear.
SELECT seq,
       greatest(0.0, 1000.0 - charge_cycles) AS rul_a,
       greatest(0.0, 850.0 - charge_cycles) AS rul_b,
       greatest(0.0, trunc(1000.0 - charge_cycles - 5 * (100 - soh))) AS rul_c,
       greatest(0.0, 40 * (soh - 70)) AS rul_d,
       least(1000.0, greatest(0.0, (1000.0 - charge_cycles) * (pow(soh / 100, 1.2) / exp(0.05 * (temperature - 25))))) AS rul_nl_pred,
       least(1000.0, greatest(0.0, 1000 * pow(greatest(0.0, 1000.0 - charge_cycles) / 1000, 0.8)
                                   * (pow(soh / 100, 1.2) / exp(0.05 * (temperature - 25))))) AS rul_nl_actual
FROM readings
