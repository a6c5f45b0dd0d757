-- Confusion metrics of predicting highlighted when the mean score exceeds t.
WITH counts AS (
    SELECT t.threshold,
           count(*) FILTER (WHERE label = 1 AND score > t.threshold) AS tp,
           count(*) FILTER (WHERE label = 0 AND score > t.threshold) AS fp,
           count(*) FILTER (WHERE label = 0 AND NOT coalesce(score > t.threshold, false)) AS tn,
           count(*) FILTER (WHERE label = 1 AND NOT coalesce(score > t.threshold, false)) AS fn
    FROM mean_scores, (VALUES (50.0), (55.0), (60.0), (65.0)) t(threshold)
    GROUP BY t.threshold
)
SELECT CAST(threshold AS DOUBLE) AS threshold,
       coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1,
       coalesce((tp + tn) / nullif(tp + tn + fp + fn, 0), 0.0) AS accuracy
FROM counts
