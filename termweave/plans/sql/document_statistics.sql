WITH f AS (SELECT doc_id, count(*) AS n_paths, CAST(sum(size_bytes) AS BIGINT) AS n_bytes FROM docs GROUP BY doc_id),
l AS (SELECT doc_id, count(*) AS n_lines FROM lines GROUP BY doc_id),
t AS (SELECT doc_id, count(*) AS n_tokens, count(DISTINCT term) AS n_terms FROM tokens GROUP BY doc_id)
SELECT f.doc_id, f.n_paths, coalesce(l.n_lines, 0) AS n_lines, coalesce(t.n_tokens, 0) AS n_tokens,
       coalesce(t.n_terms, 0) AS n_terms, f.n_bytes
FROM f LEFT JOIN l USING (doc_id) LEFT JOIN t USING (doc_id)
