SELECT run, row_number() OVER (PARTITION BY run ORDER BY score DESC, doc_id, export_path, line_no) AS position, doc_id, score
FROM valid_scores
