WITH known AS (
    SELECT column_name AS field, CASE WHEN column_type = 'VARCHAR' THEN 'string' ELSE 'array' END AS declared
    FROM (DESCRIBE SELECT * EXCLUDE (doc_seq, released_at) FROM patent_docs)
), keys AS (
    SELECT window_end, document, unnest(list_distinct(json_keys(document) || (SELECT list(field) FROM known))) AS field
    FROM raw_documents
    WHERE json_type(document) = 'OBJECT'
), typed AS (
    SELECT window_end, field,
           CASE coalesce(json_type(document, '$."' || field || '"'), 'ABSENT')
                WHEN 'ABSENT' THEN 'absent' WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string'
                WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
                ELSE 'number' END AS json_type
    FROM keys
)
SELECT window_end, field, json_type, count(*) AS documents,
       declared IS NULL OR json_type NOT IN ('null', declared) AS drift
FROM typed LEFT JOIN known USING (field)
GROUP BY window_end, field, json_type, declared
