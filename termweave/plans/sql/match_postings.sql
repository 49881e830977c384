WITH q AS (SELECT CAST(i AS INTEGER) AS word_pos, query_words('License license der que zzzzqq')[i] AS word
           FROM range(1, len(query_words('License license der que zzzzqq')) + 1) t(i))
SELECT q.word_pos, i.term, i.doc_id, i.weight FROM q JOIN idx i ON i.term = q.word
