WITH counts AS (
    SELECT grant_year, lower(word) AS word, count(DISTINCT patent_number) AS n
    FROM (SELECT *, unnest(regexp_extract_all(patent_title, '[\p{L}\p{Nd}]+')) AS word FROM dated_patents)
    GROUP BY ALL
)
SELECT now.grant_year, now.word, now.n AS patents, coalesce(before.n, 0) AS previous,
       (now.n + 1) / (coalesce(before.n, 0) + 1) AS growth,
       (row_number() OVER (PARTITION BY now.grant_year ORDER BY growth DESC, now.word))::INTEGER AS word_rank
FROM counts AS now LEFT JOIN counts AS before ON before.word = now.word AND before.grant_year = now.grant_year - 1
WHERE now.n >= 5 AND now.grant_year - 1 IN (SELECT grant_year FROM dated_patents)
QUALIFY word_rank <= 20
