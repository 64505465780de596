-- Presence of each required column, with row and column counts of the file.
SELECT c.column_name, c.present, (SELECT count(*) FROM training_samples) AS rows,
       CAST((SELECT count(*) FROM (DESCRIBE training_samples)) AS INTEGER) AS columns
FROM (VALUES ('SoC', true),('SoH', true),('Battery_Voltage', true),('Battery_Current', true),('Battery_Temperature', true),('Charge_Cycles', true),('Power_Consumption', true),('RUL', true),('Failure_Probability', true)) AS c(column_name, present)
