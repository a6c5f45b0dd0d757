-- Per match with a kick-off: scores, scores over 72 hours late, largest delay in hours.
WITH m AS (
    SELECT match_id, max(kickoff_at) AS kickoff_at FROM matches
    WHERE kickoff_at IS NOT NULL GROUP BY match_id
)
SELECT r.match_id, count(*) AS n_scores,
       count(*) FILTER (WHERE (epoch_us(r.submitted_at) - epoch_us(m.kickoff_at)) / 3600000000.0 > 72)
           AS n_late,
       max((epoch_us(r.submitted_at) - epoch_us(m.kickoff_at)) / 3600000000.0) AS max_delay_hours
FROM ratings r JOIN m ON r.match_id = m.match_id
GROUP BY r.match_id
