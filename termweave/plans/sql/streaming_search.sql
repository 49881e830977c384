WITH qs AS (SELECT qkey, max(k) AS kmax FROM valid_requests GROUP BY qkey),
w AS (SELECT qkey, unnest(string_split(qkey, ' ')) AS word FROM qs),
s AS (SELECT w.qkey, i.doc_id, round(sum(i.weight), 6) AS score FROM w JOIN idx i ON i.term = w.word GROUP BY ALL),
r AS (SELECT qkey, doc_id, score, row_number() OVER (PARTITION BY qkey ORDER BY score DESC, doc_id) AS rank FROM s)
SELECT v.request_id, CAST(r.rank AS INTEGER) AS rank, r.doc_id, r.score FROM valid_requests v JOIN r USING (qkey)
WHERE r.rank <= v.k
