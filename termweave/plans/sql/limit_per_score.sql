SELECT run, export_path, line_no, doc_id, score FROM valid_scores
QUALIFY row_number() OVER (PARTITION BY run, score ORDER BY doc_id, export_path, line_no) <= 2
