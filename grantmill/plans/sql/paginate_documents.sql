SELECT patent_number, (index // 10000 + 1)::INTEGER AS page_no, (index % 10000)::INTEGER AS position,
       count(*) OVER (PARTITION BY index // 10000) AS page_count, count(*) OVER () AS total_patent_count
FROM (SELECT patent_number, row_number() OVER (ORDER BY patent_number) - 1 AS index FROM patents)
