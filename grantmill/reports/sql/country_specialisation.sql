WITH listed AS (
    SELECT [upper(trim(i.inventor_country, ' ')) FOR i IN inventors IF trim(i.inventor_country, ' ') != '']
           AS countries, section_ids
    FROM patents
), weights AS (
    SELECT country, section_id, sum(1 / (len(countries) * len(section_ids))) AS weight
    FROM listed, unnest(countries) AS c (country), unnest(section_ids) AS s (section_id)
    GROUP BY ALL
)
SELECT *, weight / sum(weight) OVER (PARTITION BY country)
          / (sum(weight) OVER (PARTITION BY section_id) / sum(weight) OVER ()) AS advantage
FROM weights
