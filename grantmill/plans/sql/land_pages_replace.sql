SELECT run_date, window_end, request_id, page_no, page_id, strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM reply_pages
QUALIFY page_id = max(page_id) OVER (PARTITION BY run_date, window_end, request_id, page_no)
