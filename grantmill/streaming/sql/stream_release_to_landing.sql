SELECT doc_seq, releases.patent_number, released_at, min(fetched_at) AS landed_at, count(DISTINCT page_id) AS pages
FROM releases
LEFT JOIN landed_patents AS landed
       ON landed.patent_number = releases.patent_number
      AND fetched_at BETWEEN released_at AND released_at + INTERVAL 100 DAY
WHERE releases.patent_number IS NOT NULL
GROUP BY ALL
