WITH classes AS (
    SELECT c.cpc_section_id AS section_id, c.cpc_group_id AS group_id, grant_year, patent_number,
           unnest(list_append(holders, NULL)) AS holder
    FROM (SELECT *, unnest(cpcs) AS c FROM dated_patents)
    WHERE c.cpc_section_id IS NOT NULL AND c.cpc_group_id IS NOT NULL
)
SELECT (3 - bit_count(grouping(section_id, group_id, grant_year)))::INTEGER AS depth, section_id, group_id, grant_year,
       count(DISTINCT patent_number) AS patents, count(DISTINCT holder) AS assignees
FROM classes
GROUP BY ROLLUP (section_id, group_id, grant_year)
HAVING count(*) > 0
