SELECT date_trunc('quarter', grant_date)::DATE AS window_start,
       (date_trunc('quarter', grant_date) + INTERVAL 3 MONTH)::DATE AS window_end,
       count(*) AS documents, count(DISTINCT patent_number) AS patents,
       sum(coalesce(len(inventors), 0))::BIGINT AS inventor_mentions
FROM watched_releases
GROUP BY ALL
