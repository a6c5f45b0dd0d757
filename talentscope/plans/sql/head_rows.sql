-- First five ratings in submission order, numbered from 1.
SELECT CAST(row_number() OVER (
           ORDER BY submitted_at NULLS FIRST, analysis_id NULLS FIRST, attribute_id NULLS FIRST,
                    attribute_value NULLS FIRST, task_response_id NULLS FIRST, match_id NULLS FIRST,
                    evaluator_id NULLS FIRST, player_id NULLS FIRST, position_id NULLS FIRST
       ) AS INTEGER) AS row_no, *
FROM ratings
ORDER BY row_no
LIMIT 5
