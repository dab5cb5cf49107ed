SELECT term, patent_number, doc_seq, released_at, a.assignee_organization AS organization
FROM (SELECT *, unnest(assignees) AS a, unnest(range(len(assignees))) AS place FROM releases)
JOIN watch_terms ON contains(a.assignee_organization, term)
WHERE patent_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY term, patent_number ORDER BY doc_seq, place) = 1
