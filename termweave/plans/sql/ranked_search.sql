WITH q AS (SELECT unnest(query_words('License license der que zzzzqq')) AS word),
s AS (SELECT i.doc_id, round(sum(i.weight), 6) AS score FROM q JOIN idx i ON i.term = q.word GROUP BY i.doc_id)
SELECT CAST(row_number() OVER (ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM s ORDER BY score DESC, doc_id LIMIT 5
