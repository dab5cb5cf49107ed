WITH used AS (
    SELECT * FROM replies WHERE http_status = 200 AND reply IS NOT NULL
    QUALIFY page_id = max(page_id) OVER (PARTITION BY request_id, page_no)
)
SELECT used.request_id,
       row_number() OVER (PARTITION BY used.request_id ORDER BY used.page_no, landed.position) - 1 AS position,
       used.page_no, patent_number, page_one.stated_count AS reply_count, page_one.stated_total AS reply_total
FROM used
JOIN landed_patents AS landed USING (page_id)
LEFT JOIN used AS page_one ON page_one.request_id = used.request_id AND page_one.page_no = 1
