-- Each wide row under each model fold g, with features scaled by fold g's training
-- rows: a NULL cell takes the training mean (0 if none), then (x - m) / s with the
-- population deviation (0 when s = 0). Features: position_id, then attributes by id.
WITH wide AS (
    SELECT f.fold, w.*
    FROM feature_table w
    JOIN stratified_folds f USING (player_id, position_id, potential_label)
), long AS (
    UNPIVOT (SELECT * FROM wide)
    ON COLUMNS(* EXCLUDE (fold, player_id, position_id, potential_label))
    INTO NAME attribute VALUE cell
), attrs AS (
    SELECT DISTINCT attribute FROM long
), stats AS (
    SELECT g.f AS model_fold, l.attribute, avg(l.cell) AS m, stddev_pop(l.cell) AS s
    FROM long l, range(10) g(f) WHERE l.fold <> g.f
    GROUP BY g.f, l.attribute
), scaled AS (
    SELECT w.player_id, w.position_id, w.potential_label, w.fold, g.f AS model_fold, a.attribute,
           CASE WHEN coalesce(s.s, 0) = 0 THEN 0.0
                ELSE (coalesce(l.cell, coalesce(s.m, 0)) - coalesce(s.m, 0)) / s.s END AS z
    FROM wide w CROSS JOIN range(10) g(f) CROSS JOIN attrs a
    LEFT JOIN long l ON l.player_id = w.player_id AND l.position_id = w.position_id
                    AND l.potential_label = w.potential_label AND l.attribute = a.attribute
    LEFT JOIN stats s ON s.model_fold = g.f AND s.attribute = a.attribute
)
SELECT player_id, position_id, potential_label, fold, model_fold,
       CASE WHEN potential_label = 'highlighted' THEN 1 ELSE 0 END AS label,
       list_prepend(CAST(position_id AS DOUBLE), list(z ORDER BY CAST(attribute AS INTEGER))) AS features
FROM scaled
GROUP BY player_id, position_id, potential_label, fold, model_fold
