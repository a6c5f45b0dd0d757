-- Per fold: AUC (ties count one half, NULL without both classes) and confusion metrics
-- of the 5-NN vote.
WITH p AS (SELECT * FROM knn_cv_predictions), auc AS (
    SELECT a.fold,
           CASE WHEN count(*) FILTER (WHERE a.label = 1) > 0 AND count(*) FILTER (WHERE a.label = 0) > 0
                THEN sum(CASE WHEN a.label = 1 THEN
                         (SELECT count(*) FILTER (WHERE b.score < a.score)
                                 + 0.5 * count(*) FILTER (WHERE b.score = a.score)
                          FROM p b WHERE b.fold = a.fold AND b.label = 0) END)
                     / (count(*) FILTER (WHERE a.label = 1) * count(*) FILTER (WHERE a.label = 0)) END
               AS roc_auc
    FROM p a GROUP BY a.fold
), conf AS (
    SELECT fold,
           count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
    FROM p GROUP BY fold
)
SELECT c.fold, a.roc_auc,
       coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1,
       coalesce((tp + tn) / nullif(tp + tn + fp + fn, 0), 0.0) AS accuracy
FROM conf c JOIN auc a ON a.fold = c.fold
