WITH w AS (SELECT request_id, unnest(query_words(query)) AS word FROM valid_requests)
SELECT word, count(DISTINCT request_id) AS requests, coalesce(any_value(dfs.df), 0) AS df
FROM w LEFT JOIN dfs ON dfs.term = w.word GROUP BY word
