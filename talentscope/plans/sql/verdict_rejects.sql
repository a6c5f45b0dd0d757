-- Verdict rows that cannot be used, with the reason.
WITH flagged AS (
    SELECT *, potential_label IS NULL OR trim(potential_label, ' ') = '' AS missing,
           replace(lower(trim(potential_label, ' ')), ' ', '_')
               IN ('average', 'highlighted', 'below_average') AS valid
    FROM verdicts
), rated AS (
    SELECT DISTINCT task_response_id, match_id, evaluator_id, player_id FROM ratings
)
SELECT task_response_id, match_id, evaluator_id, player_id, potential_label, decided_at,
       CASE WHEN missing THEN 'missing_label' ELSE 'unknown_label' END AS reason
FROM flagged WHERE missing OR NOT coalesce(valid, false)
UNION ALL
SELECT f.task_response_id, f.match_id, f.evaluator_id, f.player_id, f.potential_label, f.decided_at,
       'orphan'
FROM flagged f
WHERE NOT f.missing AND f.valid AND NOT EXISTS (
    SELECT 1 FROM rated r WHERE r.task_response_id = f.task_response_id AND r.match_id = f.match_id
      AND r.evaluator_id = f.evaluator_id AND r.player_id = f.player_id)
