-- The first three lines of the training file.
SELECT * FROM training_samples ORDER BY sample_id LIMIT 3
