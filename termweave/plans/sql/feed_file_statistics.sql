SELECT file_path, any_value(doc_id) AS doc_id, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS counted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined, count(*) - count(DISTINCT line) AS repeated,
       coalesce(sum(len(line_terms(text))) FILTER (WHERE reason IS NULL), 0) AS tokens
FROM json_lines GROUP BY file_path
