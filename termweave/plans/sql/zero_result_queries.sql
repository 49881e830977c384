SELECT request_id, query FROM valid_requests v
WHERE NOT EXISTS (SELECT 1 FROM dfs WHERE list_contains(query_words(v.query), dfs.term))
