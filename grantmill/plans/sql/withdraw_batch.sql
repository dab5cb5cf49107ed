WITH loaded AS (
    SELECT table_name, key_value, NULL::DATE AS window_end, row_id FROM stored_rows
    UNION ALL SELECT 'patent', patent_number, window_end, NULL FROM landed_patents
    UNION ALL SELECT 'inventor', id, window_end, NULL FROM batch_inventors
    UNION ALL SELECT 'assignee', id, window_end, NULL FROM batch_assignees
    UNION ALL SELECT 'cpc', group_id, window_end, NULL FROM batch_cpcs
), judged AS (
    SELECT *, max(window_end) OVER (PARTITION BY table_name, key_value) AS latest FROM loaded
)
SELECT table_name, key_value, window_end, row_id,
       key_value IS NOT NULL AND latest IS NOT DISTINCT FROM DATE '2022-01-01' AS restored
FROM judged
WHERE window_end IS DISTINCT FROM DATE '2022-01-01'
QUALIFY key_value IS NULL
     OR row_number() OVER (PARTITION BY table_name, key_value ORDER BY window_end DESC NULLS LAST, row_id DESC) = 1
