-- Rows per fold and verdict under the stratified folds.
SELECT fold, potential_label, count(*) AS n_rows FROM stratified_folds GROUP BY fold, potential_label
