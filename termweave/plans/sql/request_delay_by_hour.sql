SELECT date_trunc('hour', issued_at AT TIME ZONE 'UTC') AS window_start, count(*) AS requests,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(issued_at) > 600000000) AS late,
       count(*) FILTER (WHERE epoch_us(received_at) < epoch_us(issued_at)) AS early,
       max(epoch_us(received_at) - epoch_us(issued_at)) / 1e6 AS max_delay_seconds
FROM requests GROUP BY ALL
