WITH careers AS (
    SELECT min(grant_year) AS cohort_year, list(grant_year) AS years
    FROM (SELECT unnest(team) AS inventor_id, grant_year FROM dated_patents)
    GROUP BY inventor_id
)
SELECT cohort_year, (year - cohort_year)::INTEGER AS years_since, count(*) AS cohort_size,
       count(*) FILTER (list_contains(years, year)) AS active, active / cohort_size AS retention
FROM (SELECT *, unnest(generate_series(cohort_year, (SELECT max(grant_year) FROM dated_patents))) AS year FROM careers)
GROUP BY cohort_year, year
