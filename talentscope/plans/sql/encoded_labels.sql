-- The wide table's verdict numbered by sorted distinct labels.
SELECT player_id, position_id, potential_label AS label_text,
       CAST(dense_rank() OVER (ORDER BY potential_label) - 1 AS INTEGER) AS label
FROM feature_table
