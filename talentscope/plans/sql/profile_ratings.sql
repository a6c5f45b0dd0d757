-- One row per ratings column: type, shape, missing count and quantiles.
SELECT CAST(t.ordinal AS INTEGER) AS ordinal, t.column_name, t.data_type, s.n_rows, s.n_columns,
       m.n_missing, q.q00, q.q05, q.q50, q.q95, q.q99, q.q100
FROM (VALUES
        (1, 'task_response_id', 'bigint'), (2, 'match_id', 'bigint'), (3, 'evaluator_id', 'bigint'),
        (4, 'player_id', 'bigint'), (5, 'position_id', 'int'), (6, 'analysis_id', 'bigint'),
        (7, 'attribute_id', 'int'), (8, 'attribute_value', 'double'), (9, 'submitted_at', 'timestamp')
     ) t(ordinal, column_name, data_type)
CROSS JOIN table_shape s
JOIN null_counts m ON m.column_name = t.column_name
LEFT JOIN column_quantiles q ON q.column_name = t.column_name
