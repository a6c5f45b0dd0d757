-- Every ratings row removed by validation, with the reason.
WITH norm AS (
    SELECT task_response_id, match_id, evaluator_id, player_id, position_id, analysis_id,
           attribute_id,
           CASE WHEN isnan(attribute_value) THEN NULL ELSE attribute_value END AS attribute_value,
           submitted_at
    FROM ratings
), copies AS (
    SELECT *, count(*) AS n_copies FROM norm GROUP BY ALL
), flagged AS (
    SELECT *, attribute_value IS NULL OR (attribute_value >= 1 AND attribute_value <= 100) AS allowed
    FROM copies
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY analysis_id, attribute_id, allowed
        ORDER BY submitted_at DESC, attribute_value DESC NULLS LAST, task_response_id DESC,
                 match_id DESC, evaluator_id DESC, player_id DESC, position_id DESC NULLS LAST
    ) AS rn
    FROM flagged
), reasons AS (
    SELECT *, list_concat(list_transform(range(n_copies - 1), lambda i: 'repeat'),
                          CASE WHEN NOT allowed THEN ['out_of_range']
                               WHEN rn > 1 THEN ['superseded'] ELSE [] END) AS rs
    FROM ranked
)
SELECT task_response_id, match_id, evaluator_id, player_id, position_id, analysis_id, attribute_id,
       attribute_value, submitted_at, unnest(rs) AS reason
FROM reasons
