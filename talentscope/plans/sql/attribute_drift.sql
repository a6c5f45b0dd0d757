-- Monthly mean clean score per attribute.
SELECT date_trunc('month', submitted_at) AS month, attribute_id, count(*) AS n_values,
       avg(attribute_value) AS mean_value
FROM clean_ratings WHERE attribute_value IS NOT NULL
GROUP BY date_trunc('month', submitted_at), attribute_id
