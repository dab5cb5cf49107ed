WITH mentions AS (
    SELECT grant_year, patent_number, a.assignee_id, a.assignee_organization AS organization
    FROM (SELECT grant_year, patent_number, unnest(assignees) AS a FROM dated_patents)
    WHERE a.assignee_id IS NOT NULL
), names AS (
    SELECT grant_year, assignee_id, organization FROM mentions WHERE organization IS NOT NULL
    GROUP BY grant_year, assignee_id, organization
    QUALIFY row_number() OVER (PARTITION BY grant_year, assignee_id ORDER BY count(*) DESC, organization) = 1
)
SELECT grant_year, assignee_id, organization, patents,
       (rank() OVER (PARTITION BY grant_year ORDER BY patents DESC))::INTEGER AS year_rank, patents / total AS share
FROM (SELECT grant_year, assignee_id, count(DISTINCT patent_number) AS patents FROM mentions GROUP BY ALL)
JOIN (SELECT grant_year, count(*) AS total FROM dated_patents GROUP BY ALL) USING (grant_year)
LEFT JOIN names USING (grant_year, assignee_id)
QUALIFY year_rank <= 10
