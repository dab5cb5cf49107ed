WITH said AS (
    SELECT 'inventor' AS entity_type, i.inventor_id AS entity_id,
           unnest(['first_name', 'last_name', 'location_id']) AS field,
           unnest([i.inventor_first_name, i.inventor_last_name, i.inventor_location_id]) AS value
    FROM (SELECT unnest(inventors) AS i FROM releases)
    UNION ALL
    SELECT 'assignee', a.assignee_id, unnest(['organization', 'type', 'location_id']),
           unnest([a.assignee_organization, a.assignee_type, a.assignee_location_id])
    FROM (SELECT unnest(assignees) AS a FROM releases)
    UNION ALL
    SELECT 'cpc', c.cpc_group_id, 'section_id', c.cpc_section_id FROM (SELECT unnest(cpcs) AS c FROM releases)
)
SELECT entity_type, entity_id, field, count(*) AS n_values, sum(n)::BIGINT AS mentions,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_mentions
FROM (SELECT *, count(*) AS n FROM said WHERE entity_id IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
GROUP BY entity_type, entity_id, field
HAVING count(*) > 1
