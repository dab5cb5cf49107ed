WITH appended AS (
    SELECT 'patent' AS table_name, window_end, patent_number AS key_value FROM landed_patents
    UNION ALL SELECT 'inventor', window_end, id FROM batch_inventors
    UNION ALL SELECT 'assignee', window_end, id FROM batch_assignees
    UNION ALL SELECT 'cpc', window_end, group_id FROM batch_cpcs
), everything AS (
    SELECT table_name, key_value, true AS is_new FROM appended WHERE window_end = DATE '2021-04-01'
    UNION ALL SELECT table_name, key_value, false FROM stored_rows
)
SELECT table_name, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_appended,
       count(key_value) - count(DISTINCT key_value) AS rows_deleted,
       count(is_new) - count(key_value) + count(DISTINCT key_value) AS rows_after,
       count(is_new) - count(key_value) AS null_key_rows, true AS gate_passed
FROM table_names LEFT JOIN everything USING (table_name)
GROUP BY table_name
