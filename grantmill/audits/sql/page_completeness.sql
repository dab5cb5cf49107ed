WITH used AS (
    SELECT * FROM replies WHERE http_status = 200 AND reply IS NOT NULL
    QUALIFY page_id = max(page_id) OVER (PARTITION BY request_id, page_no)
), numbers AS (
    SELECT request_id, count(DISTINCT patent_number) AS n FROM used JOIN landed_patents USING (page_id) GROUP BY ALL
)
SELECT request_id, count(page_id) AS pages, coalesce(sum(stated_count), 0)::BIGINT AS counted,
       coalesce(sum(length), 0)::BIGINT AS received, coalesce(max(n), 0) AS distinct_patents,
       max(stated_total) FILTER (page_no = 1) AS expected,
       coalesce(counted >= expected OR received >= expected, false) AS complete
FROM (SELECT DISTINCT request_id FROM reply_pages)
LEFT JOIN used USING (request_id)
LEFT JOIN numbers USING (request_id)
GROUP BY request_id
