WITH appended AS (
    SELECT 'patent' AS table_name, window_end, patent_number AS key_value FROM landed_patents
    UNION ALL SELECT 'inventor', window_end, id FROM batch_inventors
    UNION ALL SELECT 'assignee', window_end, id FROM batch_assignees
    UNION ALL SELECT 'cpc', window_end, group_id FROM batch_cpcs
)
SELECT loads.window_end, loads.table_name,
       count(*) FILTER (appended.window_end = loads.window_end) AS rows_appended,
       count(appended.window_end) - count(key_value) + count(DISTINCT key_value) AS rows_after,
       count(appended.window_end) - count(key_value) AS null_key_rows
FROM (SELECT DISTINCT window_end, table_name FROM reply_pages, table_names) AS loads
LEFT JOIN appended ON appended.table_name = loads.table_name AND appended.window_end <= loads.window_end
GROUP BY ALL
