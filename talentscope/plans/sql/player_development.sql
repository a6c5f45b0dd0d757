-- Per player and skill group: slope of the match means over time, and its standard error.
WITH kickoffs AS (
    SELECT match_id, max(kickoff_at) AS kickoff_at FROM matches WHERE kickoff_at IS NOT NULL GROUP BY match_id
), relative AS (
    SELECT player_id, skill_group, r.match_id, kickoff_at,
           attribute_value - avg(attribute_value) OVER (PARTITION BY evaluator_id, r.attribute_id) AS score
    FROM clean_ratings r JOIN attributes a ON r.attribute_id = a.attribute_id JOIN kickoffs k ON r.match_id = k.match_id
    WHERE attribute_value IS NOT NULL
), means AS (
    SELECT player_id, skill_group, kickoff_at, avg(score) AS y,
           (epoch_us(kickoff_at) - epoch_us(TIMESTAMP '2025-06-01')) / (365 * 86400 * 1e6) AS x
    FROM relative GROUP BY player_id, skill_group, match_id, kickoff_at
), centred AS (
    SELECT *, x - avg(x) OVER line AS dx, y - avg(y) OVER line AS dy
    FROM means WINDOW line AS (PARTITION BY player_id, skill_group)
), sloped AS (
    SELECT *, sum(dx * dy) OVER line / nullif(sum(dx * dx) OVER line, 0) AS slope
    FROM centred WINDOW line AS (PARTITION BY player_id, skill_group)
), fitted AS (
    SELECT player_id, skill_group, count(*) AS n_matches, min(kickoff_at) AS first_match_at, max(kickoff_at) AS last_match_at,
           any_value(slope) AS slope, sum((dy - slope * dx) ** 2) AS errors, sum(dx * dx) AS width
    FROM sloped GROUP BY player_id, skill_group
)
SELECT player_id, skill_group, n_matches, first_match_at, last_match_at,
       CASE WHEN first_match_at < last_match_at THEN round(slope, 6) END AS change_per_year,
       CASE WHEN first_match_at < last_match_at AND n_matches > 2
            THEN round(sqrt(errors / (n_matches - 2) / width), 6) END AS standard_error
FROM fitted
