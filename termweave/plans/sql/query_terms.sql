SELECT request_id, CAST(i AS INTEGER) AS word_pos, query_words(query)[i] AS word
FROM requests, range(1, len(query_words(query)) + 1) t(i) WHERE query IS NOT NULL
