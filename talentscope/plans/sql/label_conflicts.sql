-- Players whose wide rows carry more than one verdict.
SELECT player_id, count(*) AS n_rows, list_sort(list_distinct(list(potential_label))) AS labels
FROM feature_table GROUP BY player_id HAVING count(DISTINCT potential_label) > 1
