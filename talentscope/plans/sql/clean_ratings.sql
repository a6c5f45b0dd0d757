-- One current score per (analysis_id, attribute_id): NaN is NULL, exact repeats
-- collapse, scores outside [1, 100] go, the latest submission wins, ties go to the
-- larger score with NULL lowest.
WITH norm AS (
    SELECT task_response_id, match_id, evaluator_id, player_id, position_id, analysis_id,
           attribute_id,
           CASE WHEN isnan(attribute_value) THEN NULL ELSE attribute_value END AS attribute_value,
           submitted_at
    FROM ratings
), allowed AS (
    SELECT DISTINCT * FROM norm
    WHERE attribute_value IS NULL OR (attribute_value >= 1 AND attribute_value <= 100)
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY analysis_id, attribute_id
        ORDER BY submitted_at DESC, attribute_value DESC NULLS LAST, task_response_id DESC,
                 match_id DESC, evaluator_id DESC, player_id DESC, position_id DESC NULLS LAST
    ) AS rn
    FROM allowed
)
SELECT task_response_id, match_id, evaluator_id, player_id, position_id, analysis_id,
       attribute_id, attribute_value, submitted_at
FROM ranked WHERE rn = 1
