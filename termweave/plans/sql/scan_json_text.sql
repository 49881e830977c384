SELECT doc_id, file_path, line_no, text FROM json_lines WHERE reason IS NULL
