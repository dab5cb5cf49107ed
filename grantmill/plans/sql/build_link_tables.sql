WITH lists AS (
    SELECT 'inventor' AS link_type, patent_number, [i.inventor_id FOR i IN inventors] AS ids FROM patents
    UNION ALL SELECT 'assignee', patent_number, [a.assignee_id FOR a IN assignees] FROM patents
    UNION ALL SELECT 'cpc', patent_number, [c.cpc_group_id FOR c IN cpcs] FROM patents
)
SELECT link_type, patent_number, entity_id, min(place)::INTEGER AS position, count(*)::INTEGER AS mentions
FROM (SELECT link_type, patent_number, unnest(ids) AS entity_id, unnest(range(len(ids))) AS place FROM lists)
WHERE entity_id IS NOT NULL
GROUP BY ALL
