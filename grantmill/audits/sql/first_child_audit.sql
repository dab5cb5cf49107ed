WITH lists AS (
    SELECT patent_number, 'inventor' AS role, [i.inventor_id FOR i IN inventors] AS ids,
           [i.inventor_sequence FOR i IN inventors] AS ranks FROM patents
    UNION ALL
    SELECT patent_number, 'assignee', [a.assignee_id FOR a IN assignees], [a.assignee_sequence FOR a IN assignees]
    FROM patents
)
SELECT patent_number, role, listed_id, id AS ranked_id, place::INTEGER AS ranked_position
FROM (SELECT patent_number, role, ids[1] AS listed_id, unnest(ids) AS id, unnest(ranks) AS rank,
             unnest(range(len(ids))) AS place FROM lists)
WHERE id IS NOT NULL AND regexp_full_match(rank, '[0-9]{1,9}')
QUALIFY row_number() OVER (PARTITION BY patent_number, role ORDER BY TRY_CAST(rank AS INTEGER), place) = 1
    AND listed_id IS DISTINCT FROM id
