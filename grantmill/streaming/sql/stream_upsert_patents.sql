SELECT window_end, page_id, position, patent_number, patent_date, patent_title, patent_num_cited_by_us_patents,
       assignee_0_id, inventor_0_id, cpc_0_group_id
FROM landed_patents
QUALIFY patent_number IS NULL
     OR row_number() OVER (PARTITION BY patent_number ORDER BY window_end DESC, page_id DESC, position DESC) = 1
