WITH q AS (SELECT unnest(query_words('License license der que zzzzqq')) AS word)
SELECT i.doc_id, sum(i.weight) AS score FROM q JOIN idx i ON i.term = q.word GROUP BY i.doc_id
