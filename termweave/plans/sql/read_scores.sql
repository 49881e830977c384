SELECT run, export_path, line_no, doc_id, score FROM valid_scores
