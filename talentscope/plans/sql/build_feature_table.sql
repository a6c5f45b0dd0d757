-- The wide feature table.
SELECT * FROM feature_table
