-- Clean ratings per playing position.
SELECT position_id, count(*) AS n_rows FROM clean_ratings
WHERE position_id IS NOT NULL GROUP BY position_id
