-- Ten-fold mean of each metric of the 5-NN vote.
SELECT metric, avg(value) AS value FROM (
    UNPIVOT (SELECT * EXCLUDE (fold) FROM knn_fold_metrics)
    ON roc_auc, f1, precision, recall, accuracy INTO NAME metric VALUE value
) GROUP BY metric
