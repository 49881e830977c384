SELECT term, doc_id, cnt FROM counts
