-- Training-ready ratings per verdict.
SELECT potential_label, count(*) AS n_rows FROM outfield_ratings
WHERE potential_label IS NOT NULL GROUP BY potential_label
