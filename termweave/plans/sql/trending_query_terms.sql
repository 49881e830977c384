WITH w AS (SELECT DISTINCT date_trunc('hour', issued_at AT TIME ZONE 'UTC') AS window_start, request_id,
                  unnest(query_words(query)) AS word
           FROM checked_requests WHERE reason IS NULL),
c AS (SELECT window_start, word, count(DISTINCT request_id) AS requests FROM w GROUP BY ALL)
SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY requests DESC, word) AS INTEGER) AS rank,
       word, requests
FROM c QUALIFY rank <= 10
