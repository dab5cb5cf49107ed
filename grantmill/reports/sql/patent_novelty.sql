WITH listed AS (
    SELECT patent_number, grant_date, unnest(group_ids) AS group_id FROM dated_patents
), paired AS (
    SELECT a.patent_number, a.grant_date, a.group_id AS one, b.group_id AS other,
           rank() OVER (PARTITION BY a.group_id, b.group_id ORDER BY a.grant_date) - 1 AS precedents
    FROM listed a JOIN listed b ON a.patent_number = b.patent_number AND a.group_id < b.group_id
)
SELECT patent_number, grant_date, count(precedents) AS pairs, count(*) FILTER (precedents = 0) AS new_pairs,
       median(precedents)::DOUBLE AS median_precedents
FROM dated_patents LEFT JOIN paired USING (patent_number, grant_date)
GROUP BY ALL
