SELECT request_id, user_token, issued_at, received_at, query, k FROM requests
