-- Each verdict's means in long form, recomputed from scratch from the ratings known when it was decided.
WITH known AS (
  SELECT v.task_response_id AS t, v.match_id AS m, v.evaluator_id AS e, player_id AS p, v.potential_label, v.decided_at, r.*
  FROM current_verdicts v
  JOIN (SELECT DISTINCT analysis_id, player_id FROM ratings) own USING (player_id)
  JOIN (SELECT DISTINCT * REPLACE (CASE WHEN isnan(attribute_value) THEN NULL ELSE attribute_value END AS attribute_value) FROM ratings) r
    ON r.analysis_id = own.analysis_id AND r.submitted_at <= v.decided_at
  WHERE v.potential_label IN ('average', 'highlighted') AND (r.attribute_value IS NULL OR r.attribute_value BETWEEN 1 AND 100)
  QUALIFY row_number() OVER (
    PARTITION BY t, m, e, p, r.analysis_id, r.attribute_id
    ORDER BY r.submitted_at DESC, r.attribute_value DESC NULLS LAST, r.task_response_id DESC, r.match_id DESC,
      r.evaluator_id DESC, r.player_id DESC, r.position_id DESC NULLS LAST
  ) = 1
), scores AS (
  SELECT * FROM known WHERE attribute_value IS NOT NULL AND position_id IS NOT NULL AND position_id <> 1 AND player_id = p
), asked AS (
  SELECT DISTINCT t, m, e, p, position_id FROM scores WHERE task_response_id = t AND match_id = m AND evaluator_id = e
)
SELECT t AS task_response_id, m AS match_id, e AS evaluator_id, p AS player_id, position_id, potential_label, decided_at,
  attribute_id, avg(attribute_value) AS mean_value
FROM scores JOIN asked USING (t, m, e, p, position_id)
GROUP BY ALL
