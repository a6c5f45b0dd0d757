-- Share of agreeing scout pairs per match and player assessed by several scouts.
WITH per_label AS (
    SELECT match_id, player_id, potential_label, count(*) AS n_label
    FROM current_verdicts GROUP BY match_id, player_id, potential_label
)
SELECT match_id, player_id, sum(n_label)::BIGINT AS n_scouts, count(*)::BIGINT AS n_labels,
       sum(n_label * (n_label - 1)) / (sum(n_label) * (sum(n_label) - 1)) AS agreement
FROM per_label GROUP BY match_id, player_id HAVING sum(n_label) > 1
