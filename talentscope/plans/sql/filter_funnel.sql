-- Row counts at each stage of the feature build.
SELECT CAST(1 AS INTEGER) AS stage_no, 'raw' AS stage, (SELECT count(*) FROM ratings) AS n_rows
UNION ALL SELECT 2, 'clean', (SELECT count(*) FROM clean_ratings)
UNION ALL SELECT 3, 'labelled', (SELECT count(*) FROM labelled_ratings WHERE potential_label IS NOT NULL)
UNION ALL SELECT 4, 'no_goalkeepers', (SELECT count(*) FROM labelled_ratings
    WHERE potential_label IS NOT NULL AND position_id IS DISTINCT FROM 1)
UNION ALL SELECT 5, 'no_below_average', (SELECT count(*) FROM labelled_ratings
    WHERE potential_label IS NOT NULL AND position_id IS DISTINCT FROM 1
      AND potential_label <> 'below_average')
UNION ALL SELECT 6, 'wide', (SELECT count(*) FROM feature_table)
