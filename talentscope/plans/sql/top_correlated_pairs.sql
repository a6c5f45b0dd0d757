-- The ten most strongly correlated distinct attribute pairs.
SELECT CAST(row_number() OVER (ORDER BY abs(corr) DESC, attribute_a, attribute_b) AS INTEGER) AS rank,
       attribute_a, attribute_b, corr
FROM correlation_matrix
WHERE attribute_a < attribute_b AND corr IS NOT NULL
ORDER BY rank LIMIT 10
