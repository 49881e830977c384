SELECT doc_id, term, count(*) AS cnt FROM json_tokens GROUP BY doc_id, term
