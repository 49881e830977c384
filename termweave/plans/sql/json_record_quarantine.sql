SELECT file_path, line_no, reason FROM json_lines WHERE reason IS NOT NULL
