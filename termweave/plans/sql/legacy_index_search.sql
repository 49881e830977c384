WITH p AS (SELECT lower(term) AS term, doc_id, max(value) AS weight FROM posting_lines
           WHERE status = 'valid' AND kind = 'index'
             AND run = (SELECT min(run) FROM posting_lines WHERE status = 'valid' AND kind = 'index')
           GROUP BY ALL),
q AS (SELECT unnest(query_words('License license der que zzzzqq')) AS word),
s AS (SELECT doc_id, round(sum(weight), 6) AS score FROM q JOIN p ON p.term = q.word GROUP BY doc_id)
SELECT CAST(row_number() OVER (ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM s ORDER BY score DESC, doc_id LIMIT 10
