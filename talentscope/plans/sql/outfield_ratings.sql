-- Labelled ratings without goalkeepers and without below_average; NULLs kept.
SELECT * FROM labelled_ratings
WHERE position_id IS DISTINCT FROM 1 AND potential_label IS DISTINCT FROM 'below_average'
