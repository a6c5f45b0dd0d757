-- Attributes z-scored with the mean and population deviation of their non-NULL cells.
SELECT player_id, position_id, potential_label,
       CASE WHEN COLUMNS(* EXCLUDE (player_id, position_id, potential_label)) IS NULL THEN NULL
            WHEN stddev_pop(COLUMNS(* EXCLUDE (player_id, position_id, potential_label))) OVER () = 0
                THEN 0.0
            ELSE (COLUMNS(* EXCLUDE (player_id, position_id, potential_label))
                  - avg(COLUMNS(* EXCLUDE (player_id, position_id, potential_label))) OVER ())
                 / stddev_pop(COLUMNS(* EXCLUDE (player_id, position_id, potential_label))) OVER ()
       END
FROM feature_table
