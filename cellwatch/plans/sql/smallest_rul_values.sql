-- NaN is tested on its text form: DuckDB can fold isnan() to false from file statistics.
-- The ten smallest distinct non-missing RUL values, ranked.
SELECT CAST(row_number() OVER (ORDER BY RUL) AS INTEGER) AS rank, RUL AS rul
FROM (SELECT DISTINCT RUL FROM training_samples WHERE RUL IS NOT NULL AND NOT (lower(CAST(RUL AS VARCHAR)) IN ('nan', '-nan')) ORDER BY RUL LIMIT 10)
