WITH d AS (SELECT doc_id, coalesce(text, '') AS body FROM documents),
l AS (SELECT doc_id, unnest(split_lines(body)) AS line FROM d),
t AS (SELECT doc_id, unnest(line_terms(line)) AS term FROM l),
c AS (SELECT term, doc_id, count(*) AS cnt FROM t GROUP BY term, doc_id),
f AS (SELECT term, count(*) AS df FROM c GROUP BY term)
SELECT c.term, c.doc_id, (1 + log10(c.cnt)) * log10(1 + (SELECT count(*) FROM documents) / f.df) AS weight
FROM c JOIN f USING (term)
