-- AUC of the mean score: wins of positives over negatives, ties counting one half.
SELECT CASE WHEN n_pos > 0 AND n_neg > 0 THEN wins / (n_pos * n_neg) END AS auc,
       CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg
FROM (
    SELECT sum(CASE WHEN p.label = 1 THEN
                   (SELECT count(*) FILTER (WHERE n.score < p.score) + 0.5 * count(*) FILTER (WHERE n.score = p.score)
                    FROM mean_scores n WHERE n.label = 0) END) AS wins,
           (SELECT count(*) FROM mean_scores WHERE label = 1) AS n_pos,
           (SELECT count(*) FROM mean_scores WHERE label = 0) AS n_neg
    FROM mean_scores p
)
