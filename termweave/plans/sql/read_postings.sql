SELECT export_path, line_no, run, kind, term, doc_id, value FROM posting_lines WHERE status = 'valid'
