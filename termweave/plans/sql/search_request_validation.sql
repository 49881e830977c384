SELECT request_id, copies, reason IS NULL AS valid, reason FROM checked_requests
