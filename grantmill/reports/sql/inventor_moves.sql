WITH steps AS (
    SELECT inventor_id, lag(owner) OVER career AS from_assignee, owner AS to_assignee, grant_date,
           grant_date - lag(grant_date) OVER career AS gap
    FROM (SELECT unnest(team) AS inventor_id, patent_number, grant_date, owner FROM dated_patents)
    WHERE owner IS NOT NULL
    WINDOW career AS (PARTITION BY inventor_id ORDER BY grant_date, patent_number)
)
SELECT from_assignee, to_assignee, count(*) AS moves, count(DISTINCT inventor_id) AS inventors,
       avg(gap) AS mean_gap_days, max(grant_date) AS last_move
FROM steps
WHERE from_assignee != to_assignee
GROUP BY ALL
