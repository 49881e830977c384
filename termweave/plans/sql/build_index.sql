SELECT term, doc_id, weight FROM idx
