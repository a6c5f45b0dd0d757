-- Per player: usual position, mean scores, rank within the position, verdicts and last match.
WITH kickoffs AS (
    SELECT match_id, max(kickoff_at) AS kickoff_at FROM matches GROUP BY match_id
), scored AS (
    SELECT player_id, count(DISTINCT r.match_id) AS n_matches, count(DISTINCT evaluator_id) AS n_scouts,
           avg(attribute_value) AS mean_score,
           avg(attribute_value) FILTER (skill_group = 'technical') AS technical,
           avg(attribute_value) FILTER (skill_group = 'defending') AS defending,
           avg(attribute_value) FILTER (skill_group = 'physical') AS physical,
           avg(attribute_value) FILTER (skill_group = 'mental') AS mental,
           avg(attribute_value) FILTER (skill_group = 'goalkeeping') AS goalkeeping,
           max(kickoff_at) AS last_match_at
    FROM clean_ratings r
    LEFT JOIN attributes a ON r.attribute_id = a.attribute_id
    LEFT JOIN kickoffs k ON r.match_id = k.match_id
    GROUP BY player_id
), places AS (
    SELECT player_id, position_id, row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, position_id) AS place
    FROM clean_ratings WHERE position_id IS NOT NULL GROUP BY player_id, position_id
), judged AS (
    SELECT player_id, count(*) AS n_verdicts, count(*) FILTER (potential_label = 'highlighted') AS n_highlighted
    FROM current_verdicts GROUP BY player_id
)
SELECT s.player_id, u.position_id, position_name, n_matches, n_scouts, mean_score,
       technical, defending, physical, mental, goalkeeping,
       CASE WHEN u.position_id IS NOT NULL AND mean_score IS NOT NULL THEN
           rank() OVER (PARTITION BY u.position_id ORDER BY round(mean_score, 9) DESC NULLS LAST) END AS position_rank,
       coalesce(n_verdicts, 0) AS n_verdicts, coalesce(n_highlighted, 0) AS n_highlighted, last_match_at
FROM scored s
LEFT JOIN places u ON s.player_id = u.player_id AND u.place = 1
LEFT JOIN positions p ON u.position_id = p.position_id
LEFT JOIN judged j ON s.player_id = j.player_id
