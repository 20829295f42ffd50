-- Dense sequence numbers of distinct requests by logged time, then id.
WITH req AS (SELECT request_id, min(logged_at) AS logged_at FROM access_log WHERE request_id IS NOT NULL GROUP BY request_id)
SELECT request_id, row_number() OVER (ORDER BY logged_at, request_id) AS seq FROM req
