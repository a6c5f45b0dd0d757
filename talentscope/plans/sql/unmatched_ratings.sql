-- Assessments that have scores but no usable verdict.
SELECT task_response_id, match_id, evaluator_id, player_id, count(*) AS n_scores,
       count(DISTINCT analysis_id) AS n_analyses
FROM labelled_ratings WHERE potential_label IS NULL
GROUP BY task_response_id, match_id, evaluator_id, player_id
