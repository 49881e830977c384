SELECT term, doc_id, weight FROM idx WHERE term IN ('license', 'der', 'que', 'zzzzqq', '.')
