WITH grants AS (SELECT patent_type, date_trunc('quarter', grant_date) AS quarter FROM dated_patents),
quarters AS (
    SELECT patent_type, unnest(generate_series(min(quarter), max(quarter), INTERVAL 3 MONTH))::DATE AS quarter_start
    FROM grants GROUP BY patent_type
)
SELECT quarters.patent_type, quarter_start, count(*) FILTER (quarter = quarter_start) AS patents,
       count(*) FILTER (quarter >= quarter_start - INTERVAL 9 MONTH) AS patents_4q, count(*) AS patents_to_date,
       patents / nullif(count(*) FILTER (quarter = quarter_start - INTERVAL 12 MONTH), 0) AS yoy_ratio
FROM quarters JOIN grants ON grants.patent_type IS NOT DISTINCT FROM quarters.patent_type AND quarter <= quarter_start
GROUP BY quarters.patent_type, quarter_start
