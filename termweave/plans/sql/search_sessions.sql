WITH r AS (SELECT request_id, user_token, issued_at FROM requests WHERE user_token IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(issued_at) OVER w IS NULL
                      OR epoch_us(issued_at) - epoch_us(lag(issued_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new
      FROM r WINDOW w AS (PARTITION BY user_token ORDER BY issued_at, request_id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_token ORDER BY issued_at, request_id ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_token, min(issued_at) AS session_start, max(issued_at) AS session_end, count(*) AS requests
FROM s GROUP BY user_token, sid
