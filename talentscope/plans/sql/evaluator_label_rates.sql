-- How often each scout gives each verdict.
SELECT evaluator_id, count(*) AS n_verdicts,
       count(*) FILTER (WHERE potential_label = 'highlighted') AS n_highlighted,
       count(*) FILTER (WHERE potential_label = 'below_average') AS n_below_average,
       count(*) FILTER (WHERE potential_label = 'highlighted') / count(*) AS highlighted_share
FROM current_verdicts GROUP BY evaluator_id
