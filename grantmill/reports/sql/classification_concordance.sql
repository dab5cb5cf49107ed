WITH codes AS (
    SELECT patent_number, group_ids, 'ipc' AS scheme, unnest([i.ipc_section || i.ipc_class FOR i IN ipcs]) AS code
    FROM patents
    UNION SELECT patent_number, group_ids, 'uspc', unnest([u.uspc_mainclass_id FOR u IN uspcs]) FROM patents
), together AS (
    SELECT scheme, code, count(*) OVER (PARTITION BY scheme, code) AS total, unnest(group_ids) AS cpc_group_id
    FROM codes
    WHERE code IS NOT NULL AND len(group_ids) > 0
)
SELECT scheme, code, cpc_group_id, count(*) AS patents, count(*) / total AS share,
       row_number() OVER (PARTITION BY scheme, code ORDER BY count(*) DESC, cpc_group_id) = 1 AS is_best
FROM together
GROUP BY scheme, code, cpc_group_id, total
