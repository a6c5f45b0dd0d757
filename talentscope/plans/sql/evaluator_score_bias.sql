-- Each scout's mean score against the overall mean.
SELECT evaluator_id, count(*) AS n_values, avg(attribute_value) AS mean_value,
       avg(attribute_value) - (SELECT avg(attribute_value) FROM clean_ratings
                               WHERE attribute_value IS NOT NULL) AS bias
FROM clean_ratings WHERE attribute_value IS NOT NULL GROUP BY evaluator_id
