WITH lists AS (
    SELECT 'inventor' AS entity_type, doc_seq, [[i.inventor_id, i.inventor_last_name] FOR i IN inventors] AS listed
    FROM releases
    UNION ALL SELECT 'assignee', doc_seq, [[a.assignee_id, a.assignee_organization] FOR a IN assignees] FROM releases
    UNION ALL SELECT 'cpc', doc_seq, [[c.cpc_group_id, c.cpc_section_id] FOR c IN cpcs] FROM releases
)
SELECT entity_type, entry[1] AS entity_id, last(entry[2] ORDER BY doc_seq, place) AS label,
       count(DISTINCT doc_seq) AS documents, min(doc_seq) AS first_doc_seq, max(doc_seq) AS last_doc_seq
FROM (SELECT entity_type, doc_seq, unnest(listed) AS entry, unnest(range(len(listed))) AS place FROM lists)
WHERE entry[1] IS NOT NULL
GROUP BY ALL
