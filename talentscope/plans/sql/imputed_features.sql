-- NULL cells replaced by the attribute's mean over all wide rows.
SELECT player_id, position_id, potential_label,
       coalesce(COLUMNS(* EXCLUDE (player_id, position_id, potential_label)),
                avg(COLUMNS(* EXCLUDE (player_id, position_id, potential_label))) OVER ())
FROM feature_table
