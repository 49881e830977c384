SELECT doc_id, path, line_no, line FROM lines
