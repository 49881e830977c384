WITH c AS (SELECT term, doc_id, count(*) AS cnt FROM json_tokens GROUP BY term, doc_id),
f AS (SELECT term, count(*) AS df FROM c GROUP BY term),
n AS (SELECT count(DISTINCT base_name(file_path)) AS n FROM json_records)
SELECT c.term, c.doc_id, (1 + log10(c.cnt)) * log10(1 + (SELECT n FROM n) / f.df) AS weight FROM c JOIN f USING (term)
