-- Per match: distinct scouts, players and clean scores, with competition and kick-off.
WITH m AS (
    SELECT match_id, max(competition) AS competition, max(kickoff_at) AS kickoff_at
    FROM matches GROUP BY match_id
), r AS (
    SELECT match_id, count(DISTINCT evaluator_id) AS n_evaluators,
           count(DISTINCT player_id) AS n_players, count(*) AS n_scores
    FROM clean_ratings GROUP BY match_id
)
SELECT m.match_id, m.competition, m.kickoff_at,
       coalesce(r.n_evaluators, 0) AS n_evaluators, coalesce(r.n_players, 0) AS n_players,
       coalesce(r.n_scores, 0) AS n_scores
FROM m LEFT JOIN r ON m.match_id = r.match_id
