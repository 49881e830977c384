SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY weight DESC, term) AS INTEGER) AS rank, term, weight
FROM idx QUALIFY rank <= 10
