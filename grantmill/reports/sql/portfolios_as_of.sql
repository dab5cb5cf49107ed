WITH known AS (
    SELECT as_of, owner, cited_by
    FROM releases JOIN (SELECT make_date(unnest(range(2018, 2024)), 1, 1) AS as_of) ON released_at < as_of
    WHERE patent_number IS NOT NULL
    QUALIFY doc_seq = max(doc_seq) OVER (PARTITION BY as_of, patent_number)
)
SELECT as_of, owner AS assignee_id, count(*) AS patents, coalesce(sum(cited_by), 0)::BIGINT AS citations
FROM known
WHERE owner IS NOT NULL
GROUP BY ALL
