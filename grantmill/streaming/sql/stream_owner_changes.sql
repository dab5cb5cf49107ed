SELECT doc_seq, patent_number, released_at, lag(owner) OVER history AS old_owner, owner AS new_owner,
       lag(doc_seq) OVER history AS previous_doc_seq
FROM releases
WHERE patent_number IS NOT NULL AND owner IS NOT NULL
WINDOW history AS (PARTITION BY patent_number ORDER BY doc_seq)
QUALIFY old_owner != new_owner
