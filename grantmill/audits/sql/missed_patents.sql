WITH due AS (
    SELECT patent_number, grant_date, (date_trunc('quarter', grant_date) + INTERVAL 3 MONTH)::DATE AS window_end,
           (SELECT min(released_at) FROM patent_docs WHERE patent_number = dated.patent_number) AS first_released_at
    FROM dated_patents AS dated
)
SELECT *, CASE WHEN first_released_at >= window_end THEN 'late' ELSE 'lost' END AS reason
FROM due ANTI JOIN landed_patents USING (patent_number)
WHERE window_end IN (SELECT window_end FROM reply_pages)
