WITH batch AS (
    SELECT * FROM watched_releases WHERE grant_date >= DATE '2021-01-01' AND grant_date < DATE '2021-04-01'
), appended AS (
    SELECT 'patent' AS table_name, patent_number AS key_value FROM batch
    UNION ALL SELECT DISTINCT 'inventor', unnest([i.inventor_id FOR i IN inventors]) FROM batch
    UNION ALL SELECT DISTINCT 'assignee', unnest([a.assignee_id FOR a IN assignees]) FROM batch
    UNION ALL SELECT 'cpc', pair[1]
              FROM (SELECT DISTINCT unnest([[c.cpc_group_id, c.cpc_section_id] FOR c IN cpcs]) AS pair FROM batch)
), keys AS (
    SELECT table_name, key_value, bool_or(is_new) AS arrived, bool_or(NOT is_new) AS was_stored, count(*) AS n
    FROM (SELECT *, true AS is_new FROM appended UNION ALL SELECT table_name, key_value, false FROM stored_rows)
    GROUP BY ALL
)
SELECT table_name, count(key_value) FILTER (NOT was_stored) AS keys_inserted,
       count(key_value) FILTER (arrived AND was_stored) AS keys_replaced,
       count(key_value) FILTER (NOT arrived) AS keys_untouched,
       coalesce(sum(n) FILTER (key_value IS NULL), 0)::BIGINT AS null_key_rows,
       count(key_value) + null_key_rows AS rows_after
FROM table_names LEFT JOIN keys USING (table_name)
GROUP BY table_name
