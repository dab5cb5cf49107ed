WITH rated AS (
    SELECT holders, cited_by, cited_by / nullif(avg(cited_by) OVER (PARTITION BY grant_year, main_section), 0) AS impact
    FROM dated_patents
    WHERE cited_by IS NOT NULL
), held AS (
    SELECT *, row_number() OVER (PARTITION BY assignee_id ORDER BY cited_by DESC) AS place
    FROM (SELECT unnest(holders) AS assignee_id, cited_by, impact FROM rated)
)
SELECT assignee_id, count(*) AS patents, sum(cited_by)::BIGINT AS citations,
       (count(*) FILTER (cited_by >= place))::INTEGER AS h_index, avg(impact) AS relative_impact
FROM held
GROUP BY assignee_id
