SELECT file_path, term, count(*) AS cnt FROM (
    SELECT file_path, unnest(line_terms(text)) AS term FROM json_lines
    WHERE file_path NOT IN (SELECT file_path FROM json_lines WHERE reason IS NOT NULL))
GROUP BY ALL
