-- Pearson correlation of every ordered attribute pair over rows where both are set.
SELECT CAST(a.attribute AS INTEGER) AS attribute_a, CAST(b.attribute AS INTEGER) AS attribute_b,
       regr_sxy(b.cell, a.cell) / nullif(sqrt(regr_sxx(b.cell, a.cell) * regr_syy(b.cell, a.cell)), 0)
           AS corr
FROM wide_cells a JOIN wide_cells b ON a.row_id = b.row_id
GROUP BY a.attribute, b.attribute
