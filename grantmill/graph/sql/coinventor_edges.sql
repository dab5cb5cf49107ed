SELECT inventor_a, inventor_b, count(*) AS patents, sum(1 / (len(team) - 1)) AS strength,
       min(grant_date) AS first_date, max(grant_date) AS last_date
FROM patents, unnest(team) AS a (inventor_a), unnest(team) AS b (inventor_b)
WHERE inventor_a < inventor_b
GROUP BY ALL
