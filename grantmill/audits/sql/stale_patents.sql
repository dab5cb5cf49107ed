WITH landed AS (
    SELECT patent_number AS number, * EXCLUDE (window_end, position)
    FROM landed_patents
    WHERE patent_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patent_number ORDER BY window_end DESC, page_id DESC, position DESC) = 1
), released AS (
    SELECT patent_number AS number, doc_seq, released_at, COLUMNS('^patent_'), owner AS assignee_0_id,
           inventors[1].inventor_id AS inventor_0_id, cpcs[1].cpc_group_id AS cpc_0_group_id
    FROM patents
)
SELECT number AS patent_number, page_id, fetched_at, doc_seq, released_at,
       string_agg(field, ',' ORDER BY field) AS changed_fields
FROM (FROM landed UNPIVOT INCLUDE NULLS (old_value FOR field IN (COLUMNS(* EXCLUDE (number, page_id, fetched_at)))))
JOIN (FROM released UNPIVOT INCLUDE NULLS (new_value FOR field IN (COLUMNS(* EXCLUDE (number, doc_seq, released_at)))))
     USING (number, field)
WHERE released_at > fetched_at AND new_value IS DISTINCT FROM old_value
GROUP BY ALL
