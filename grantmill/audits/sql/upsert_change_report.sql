WITH new_rows AS (
    SELECT patent_number AS number, * EXCLUDE (window_end, page_id, fetched_at, position)
    FROM landed_patents
    WHERE patent_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patent_number ORDER BY window_end DESC, page_id DESC, position DESC) = 1
), old_rows AS (
    SELECT patent_number AS number, * FROM stored_patents QUALIFY row_id = max(row_id) OVER (PARTITION BY patent_number)
), compared AS (
    SELECT number, row_id,
           string_agg(field, ',' ORDER BY field) FILTER (new_value IS DISTINCT FROM old_value) AS changed
    FROM (FROM new_rows UNPIVOT INCLUDE NULLS (new_value FOR field IN (COLUMNS(* EXCLUDE (number)))))
    LEFT JOIN (FROM old_rows UNPIVOT INCLUDE NULLS (old_value FOR field IN (COLUMNS(* EXCLUDE (number, row_id)))))
         USING (number, field)
    GROUP BY ALL
)
SELECT number AS patent_number,
       CASE WHEN row_id IS NULL THEN 'insert' WHEN changed IS NULL THEN 'unchanged' ELSE 'update' END AS action,
       row_id AS old_row_id, CASE WHEN row_id IS NOT NULL THEN changed END AS changed_fields
FROM compared
