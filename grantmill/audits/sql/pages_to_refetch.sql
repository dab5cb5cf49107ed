WITH used AS (
    SELECT * FROM replies WHERE http_status = 200 AND reply IS NOT NULL
    QUALIFY page_id = max(page_id) OVER (PARTITION BY request_id, page_no)
), needed AS (
    SELECT request_id, unnest(generate_series(1, greatest(max(page_no), 1))) AS page_no
    FROM (SELECT request_id, page_no FROM reply_pages
          UNION ALL SELECT request_id, ceil(stated_total / length)::BIGINT FROM used WHERE page_no = 1 AND length > 0)
    GROUP BY request_id
), missing AS (
    SELECT *, page_no - row_number() OVER (PARTITION BY request_id ORDER BY page_no) AS run
    FROM needed ANTI JOIN used USING (request_id, page_no)
)
SELECT request_id, min(page_no) AS first_page, max(page_no) AS last_page FROM missing GROUP BY request_id, run
