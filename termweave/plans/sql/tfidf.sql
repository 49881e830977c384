SELECT term, doc_id, tf, idf, weight FROM idx
