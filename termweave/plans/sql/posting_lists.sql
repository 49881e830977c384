SELECT term, list(struct_pack(doc_id := doc_id, tf := 1 + log10(cnt)) ORDER BY doc_id) AS postings
FROM counts GROUP BY term
