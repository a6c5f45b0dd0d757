-- Exact, linearly interpolated quantiles of each numeric ratings column.
WITH long AS (
    UNPIVOT (
        SELECT CAST(task_response_id AS DOUBLE) AS task_response_id,
               CAST(match_id AS DOUBLE) AS match_id,
               CAST(evaluator_id AS DOUBLE) AS evaluator_id,
               CAST(player_id AS DOUBLE) AS player_id,
               CAST(position_id AS DOUBLE) AS position_id,
               CAST(analysis_id AS DOUBLE) AS analysis_id,
               CAST(attribute_id AS DOUBLE) AS attribute_id,
               attribute_value
        FROM ratings
    ) ON COLUMNS(*) INTO NAME column_name VALUE value
), q AS (
    SELECT column_name, quantile_cont(value, [0, 0.05, 0.5, 0.95, 0.99, 1]) AS qs
    FROM long WHERE NOT isnan(value) GROUP BY column_name
), names AS (
    SELECT * FROM (VALUES ('task_response_id'), ('match_id'), ('evaluator_id'), ('player_id'),
                          ('position_id'), ('analysis_id'), ('attribute_id'), ('attribute_value'))
        t(column_name)
)
SELECT names.column_name, qs[1] AS q00, qs[2] AS q05, qs[3] AS q50, qs[4] AS q95,
       qs[5] AS q99, qs[6] AS q100
FROM names LEFT JOIN q ON names.column_name = q.column_name
