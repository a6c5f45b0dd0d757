-- Missing values per ratings column; a NaN score counts as missing.
UNPIVOT (
    SELECT count(*) FILTER (WHERE task_response_id IS NULL) AS task_response_id,
           count(*) FILTER (WHERE match_id IS NULL) AS match_id,
           count(*) FILTER (WHERE evaluator_id IS NULL) AS evaluator_id,
           count(*) FILTER (WHERE player_id IS NULL) AS player_id,
           count(*) FILTER (WHERE position_id IS NULL) AS position_id,
           count(*) FILTER (WHERE analysis_id IS NULL) AS analysis_id,
           count(*) FILTER (WHERE attribute_id IS NULL) AS attribute_id,
           count(*) FILTER (WHERE attribute_value IS NULL OR isnan(attribute_value)) AS attribute_value,
           count(*) FILTER (WHERE submitted_at IS NULL) AS submitted_at
    FROM ratings
) ON COLUMNS(*) INTO NAME column_name VALUE n_missing
