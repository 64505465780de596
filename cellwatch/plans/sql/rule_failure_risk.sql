-- Rule-based failure risk per reading by three formulas.
SELECT seq,
       least(1.0, (100 - soh) / 100 + (temperature - 25) / 100) AS risk_a,
       least(1.0, greatest(0.0, 0.5e0 * (100 - soh) / 100 + 0.3e0 * (temperature - 25) / 100 + 0.2e0 * charge_cycles / 1000)) AS risk_b,
       least(1.0, greatest(0.0, (greatest(0.0, 80 - soh) + greatest(0.0, temperature - 50) + greatest(0.0, 15 - soc)) / 100)) AS risk_c
FROM readings
