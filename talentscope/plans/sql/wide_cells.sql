-- The wide table's non-NULL attribute cells in long form, one row id per wide row.
UNPIVOT (
    SELECT row_number() OVER () AS row_id,
           CASE WHEN potential_label = 'highlighted' THEN 1.0 ELSE 0.0 END AS y,
           * EXCLUDE (player_id, position_id, potential_label)
    FROM feature_table
) ON COLUMNS(* EXCLUDE (row_id, y)) INTO NAME attribute VALUE cell
