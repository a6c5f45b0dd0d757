-- Filled and missing cells per attribute column of the wide table.
WITH long AS (
    UNPIVOT (SELECT * EXCLUDE (player_id, position_id, potential_label) FROM feature_table)
    ON COLUMNS(*) INTO NAME attribute VALUE cell
), filled AS (
    SELECT CAST(attribute AS INTEGER) AS attribute_id, count(*) AS n_filled FROM long GROUP BY attribute
)
SELECT attribute_id, n_filled, (SELECT count(*) FROM feature_table) - n_filled AS n_missing FROM filled
