-- Correlation of each attribute with the 0/1 highlighted label.
SELECT CAST(attribute AS INTEGER) AS attribute_id, count(*) AS n_rows,
       regr_sxy(y, cell) / nullif(sqrt(regr_sxx(y, cell) * regr_syy(y, cell)), 0) AS corr
FROM wide_cells GROUP BY attribute
