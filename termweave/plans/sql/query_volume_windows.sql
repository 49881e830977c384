SELECT date_trunc('hour', issued_at AT TIME ZONE 'UTC') AS window_start, count(*) AS requests,
       count(DISTINCT user_token) AS callers, count(*) FILTER (WHERE user_token IS NULL) AS anonymous
FROM requests GROUP BY ALL
