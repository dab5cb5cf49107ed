SELECT * EXCLUDE (row_id, window_end, page_id, fetched_at, position)
FROM (SELECT * FROM stored_patents UNION ALL BY NAME SELECT * FROM landed_patents)
QUALIFY patent_number IS NULL OR row_number() OVER (
    PARTITION BY patent_number ORDER BY window_end DESC NULLS LAST, page_id DESC, position DESC, row_id DESC) = 1
