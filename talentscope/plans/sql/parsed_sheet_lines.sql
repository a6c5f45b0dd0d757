-- Every non-empty score-sheet data line parsed through its file's header, with the
-- first failing check as its reason (NULL when accepted).
WITH hdr AS (
    SELECT file_name,
           string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), ';') AS header
    FROM score_sheets WHERE line_no = 1
), hdr_ok AS (
    SELECT file_name, header,
           list_sort(header) = ['analysis_id', 'attribute_id', 'attribute_value', 'evaluator_id',
                                'match_id', 'player_id', 'position_id', 'task_response_id'] AS ok
    FROM hdr
), data AS (
    SELECT s.file_name, s.line_no, s.line, s.received_at,
           regexp_replace(s.line, '\r$', '') AS text
    FROM score_sheets s WHERE s.line_no > 1
), fielded AS (
    SELECT d.*, h.header, coalesce(h.ok, false) AS header_ok, string_split(d.text, ';') AS fields
    FROM data d LEFT JOIN hdr_ok h ON d.file_name = h.file_name
    WHERE d.text <> ''
), raw AS (
    SELECT *,
           trim(fields[list_position(header, 'task_response_id')], ' ') AS r_task,
           trim(fields[list_position(header, 'match_id')], ' ') AS r_match,
           trim(fields[list_position(header, 'evaluator_id')], ' ') AS r_eval,
           trim(fields[list_position(header, 'player_id')], ' ') AS r_player,
           trim(fields[list_position(header, 'position_id')], ' ') AS r_pos,
           trim(fields[list_position(header, 'analysis_id')], ' ') AS r_analysis,
           trim(fields[list_position(header, 'attribute_id')], ' ') AS r_attr,
           trim(fields[list_position(header, 'attribute_value')], ' ') AS r_value
    FROM fielded
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(r_task, '[+-]?[0-9]+') THEN TRY_CAST(r_task AS BIGINT) END AS task_response_id,
           CASE WHEN regexp_full_match(r_match, '[+-]?[0-9]+') THEN TRY_CAST(r_match AS BIGINT) END AS match_id,
           CASE WHEN regexp_full_match(r_eval, '[+-]?[0-9]+') THEN TRY_CAST(r_eval AS BIGINT) END AS evaluator_id,
           CASE WHEN regexp_full_match(r_player, '[+-]?[0-9]+') THEN TRY_CAST(r_player AS BIGINT) END AS player_id,
           CASE WHEN regexp_full_match(r_pos, '[+-]?[0-9]+') THEN TRY_CAST(r_pos AS INTEGER) END AS position_id,
           CASE WHEN regexp_full_match(r_analysis, '[+-]?[0-9]+') THEN TRY_CAST(r_analysis AS BIGINT) END AS analysis_id,
           CASE WHEN regexp_full_match(r_attr, '[+-]?[0-9]+') THEN TRY_CAST(r_attr AS INTEGER) END AS attribute_id,
           CASE WHEN regexp_full_match(r_value, '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)')
                THEN TRY_CAST(replace(r_value, ',', '.') AS DOUBLE) END AS attribute_value
    FROM raw
)
SELECT task_response_id, match_id, evaluator_id, player_id, position_id, analysis_id, attribute_id,
       attribute_value, received_at AS submitted_at, file_name, line_no, line,
       CASE WHEN NOT header_ok THEN 'bad_header'
            WHEN len(fields) <> 8 THEN 'field_count'
            WHEN task_response_id IS NULL OR match_id IS NULL OR evaluator_id IS NULL
              OR player_id IS NULL OR analysis_id IS NULL OR attribute_id IS NULL
              OR (r_pos <> '' AND position_id IS NULL)
              OR (r_value <> '' AND attribute_value IS NULL) THEN 'bad_number'
            WHEN r_value <> '' AND (attribute_value < 1 OR attribute_value > 100) THEN 'out_of_range'
       END AS reason
FROM typed
