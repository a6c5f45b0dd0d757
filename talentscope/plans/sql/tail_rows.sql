-- Last five ratings in submission order, numbered 1..5 in that order.
WITH numbered AS (
    SELECT row_number() OVER (
               ORDER BY submitted_at NULLS FIRST, analysis_id NULLS FIRST, attribute_id NULLS FIRST,
                        attribute_value NULLS FIRST, task_response_id NULLS FIRST, match_id NULLS FIRST,
                        evaluator_id NULLS FIRST, player_id NULLS FIRST, position_id NULLS FIRST
           ) AS pos, count(*) OVER () AS n, *
    FROM ratings
)
SELECT CAST(pos - greatest(n - 5, 0) AS INTEGER) AS row_no, task_response_id, match_id, evaluator_id, player_id,
       position_id, analysis_id, attribute_id, attribute_value, submitted_at
FROM numbered WHERE pos > n - 5
