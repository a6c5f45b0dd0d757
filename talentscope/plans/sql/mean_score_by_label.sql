-- Mean non-NULL score per verdict among training-ready ratings.
SELECT potential_label, avg(attribute_value) AS mean_value, count(attribute_value) AS n_values
FROM outfield_ratings WHERE potential_label IS NOT NULL GROUP BY potential_label
