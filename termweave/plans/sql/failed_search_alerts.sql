WITH w AS (SELECT request_id, unnest(query_words(query)) AS word FROM valid_requests),
failed AS (
    SELECT user_token, request_id, issued_at FROM requests
    WHERE user_token IS NOT NULL AND request_id IN (SELECT request_id FROM valid_requests)
      AND request_id NOT IN (SELECT request_id FROM w JOIN dfs ON term = word)),
steps AS (SELECT *, coalesce(issued_at - lag(issued_at) OVER o > INTERVAL 10 MINUTE, true) AS new FROM failed
          WINDOW o AS (PARTITION BY user_token ORDER BY issued_at, request_id)),
runs AS (SELECT *, sum(CAST(new AS INTEGER)) OVER (PARTITION BY user_token ORDER BY issued_at, request_id) AS run FROM steps)
SELECT user_token, min(issued_at) AS burst_start, list(issued_at ORDER BY issued_at, request_id)[3] AS alert_at, count(*) AS failures
FROM runs GROUP BY user_token, run HAVING count(*) >= 3
