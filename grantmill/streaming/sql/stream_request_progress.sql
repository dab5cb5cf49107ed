WITH attempts AS (SELECT *, coalesce(http_status = 200, false) AND reply IS NOT NULL AS usable FROM replies),
counted AS (SELECT * FROM attempts WHERE usable QUALIFY page_id = min(page_id) OVER (PARTITION BY request_id, page_no)),
running AS (
    SELECT page_id, sum(length) OVER in_order AS so_far, max(stated_total) FILTER (page_no = 1) OVER in_order AS total
    FROM counted
    WINDOW in_order AS (PARTITION BY request_id ORDER BY page_id)
)
SELECT request_id, count(*) AS attempts, count(*) FILTER (NOT usable) AS failed,
       coalesce(max(so_far), 0)::BIGINT AS received, max(total) AS expected,
       arg_min(fetched_at, page_id) FILTER (so_far >= total) AS completed_at
FROM attempts LEFT JOIN running USING (page_id)
GROUP BY request_id
