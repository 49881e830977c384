SELECT doc_id, path, line_no, pos, term FROM tokens
