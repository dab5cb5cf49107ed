SELECT DATE '2021-04-01' AS window_end, patent_number, patent_date, patent_title,
       len(assignees)::INTEGER AS n_assignees, len(inventors)::INTEGER AS n_inventors, len(cpcs)::INTEGER AS n_cpcs
FROM watched_releases
WHERE grant_date >= DATE '2021-01-01' AND grant_date < DATE '2021-04-01'
