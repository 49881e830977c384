SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY weight DESC, doc_id) AS INTEGER) AS rank, doc_id, weight
FROM idx QUALIFY rank <= 10
