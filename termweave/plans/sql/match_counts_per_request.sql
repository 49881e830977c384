WITH w AS (SELECT request_id, unnest(query_words(query)) AS word FROM valid_requests),
kn AS (SELECT request_id, CAST(count(dfs.term) AS INTEGER) AS known_words FROM w LEFT JOIN dfs ON dfs.term = w.word GROUP BY request_id),
s AS (SELECT request_id, i.doc_id, sum(i.weight) AS score FROM w JOIN idx i ON i.term = w.word GROUP BY ALL),
m AS (SELECT request_id, count(*) AS matched_docs, max(round(score, 6)) AS top_score FROM s GROUP BY request_id)
SELECT v.request_id, coalesce(kn.known_words, 0) AS known_words, coalesce(m.matched_docs, 0) AS matched_docs, m.top_score
FROM valid_requests v LEFT JOIN kn USING (request_id) LEFT JOIN m USING (request_id)
