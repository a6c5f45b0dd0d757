-- Mean score of each attribute by position and verdict.
SELECT position_id, potential_label, attribute_id, avg(attribute_value) AS mean_value,
       count(*) AS n_values
FROM outfield_ratings
WHERE position_id IS NOT NULL AND potential_label IS NOT NULL AND attribute_value IS NOT NULL
GROUP BY position_id, potential_label, attribute_id
