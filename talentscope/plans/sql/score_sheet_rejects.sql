-- Score-sheet lines that cannot become rating rows, with the reason.
SELECT file_name, line_no, line, reason FROM parsed_sheet_lines WHERE reason IS NOT NULL
