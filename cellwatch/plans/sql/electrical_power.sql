-- Power from voltage and current beside the stored power.
SELECT seq, abs(voltage * current) AS power_w, abs(voltage * current) / 1000 AS power_kw,
       voltage * current / 1000 AS signed_kw, power_consumption AS stored_w,
       power_consumption - abs(voltage * current) AS deviation
FROM readings
