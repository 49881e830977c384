SELECT term, doc_id, 1 + log10(cnt) AS tf FROM counts
