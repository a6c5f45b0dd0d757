-- Accepted score-sheet lines as typed rating rows.
SELECT task_response_id, match_id, evaluator_id, player_id, position_id, analysis_id, attribute_id,
       attribute_value, submitted_at, file_name, line_no
FROM parsed_sheet_lines WHERE reason IS NULL
