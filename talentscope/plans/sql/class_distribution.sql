-- Count and percentage of each verdict among training-ready ratings.
SELECT potential_label, count(*) AS n_rows,
       round(100.0 * count(*) / sum(count(*)) OVER (), 1) AS percent
FROM outfield_ratings WHERE potential_label IS NOT NULL GROUP BY potential_label
