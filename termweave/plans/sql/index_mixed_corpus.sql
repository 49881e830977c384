WITH o AS (SELECT doc_id, term FROM tokens UNION ALL SELECT doc_id, term FROM json_tokens),
c AS (SELECT term, doc_id, count(*) AS cnt FROM o GROUP BY term, doc_id),
f AS (SELECT term, count(*) AS df FROM c GROUP BY term),
n AS (SELECT count(DISTINCT d) AS n FROM (SELECT doc_id AS d FROM docs UNION SELECT base_name(file_path) FROM json_records))
SELECT c.term, c.doc_id, (1 + log10(c.cnt)) * log10(1 + (SELECT n FROM n) / f.df) AS weight FROM c JOIN f USING (term)
