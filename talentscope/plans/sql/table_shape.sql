-- Row count (repeats included) and column count of the raw ratings.
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(9 AS INTEGER) AS n_columns FROM ratings
