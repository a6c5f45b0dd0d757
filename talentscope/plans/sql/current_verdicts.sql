-- One current verdict per (task, match, scout, player): canonical labels only, the
-- latest decision wins, ties go to the alphabetically last label.
WITH canon AS (
    SELECT task_response_id, match_id, evaluator_id, player_id,
           replace(lower(trim(potential_label, ' ')), ' ', '_') AS potential_label, decided_at
    FROM verdicts
), valid AS (
    SELECT * FROM canon WHERE potential_label IN ('average', 'highlighted', 'below_average')
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY task_response_id, match_id, evaluator_id, player_id
        ORDER BY decided_at DESC, potential_label DESC
    ) AS rn
    FROM valid
)
SELECT task_response_id, match_id, evaluator_id, player_id, potential_label, decided_at
FROM ranked WHERE rn = 1
