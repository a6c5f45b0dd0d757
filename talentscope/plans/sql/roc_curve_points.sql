-- True and false positive rates of score >= s at every distinct score s.
WITH per_score AS (
    SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
    FROM mean_scores WHERE score IS NOT NULL GROUP BY score
), totals AS (
    SELECT sum(pos) AS n_pos, sum(neg) AS n_neg FROM per_score
)
SELECT score AS threshold,
       coalesce(sum(pos) OVER (ORDER BY score DESC) / nullif((SELECT n_pos FROM totals), 0), 0.0) AS tpr,
       coalesce(sum(neg) OVER (ORDER BY score DESC) / nullif((SELECT n_neg FROM totals), 0), 0.0) AS fpr
FROM per_score
