WITH RECURSIVE members AS (
    SELECT page_id, position, window_end, []::VARCHAR[] AS path, document AS member
    FROM raw_documents
    WHERE json_type(document) = 'OBJECT'
    UNION ALL
    SELECT page_id, position, window_end, list_append(path, name), member -> ('$."' || name || '"')
    FROM (SELECT *, unnest(json_keys(member)) AS name FROM members WHERE json_type(member) = 'OBJECT')
), cells AS (
    SELECT page_id, position, window_end, array_to_string(path, '_') AS column_name, member ->> '$' AS value
    FROM members
    WHERE json_type(member) NOT IN ('OBJECT', 'ARRAY', 'NULL')
), declared AS (
    SELECT column_name FROM (DESCRIBE patent_docs) WHERE starts_with(column_name, 'patent_')
)
SELECT page_id, position, column_name, value,
       CASE WHEN column_name NOT IN (FROM declared) THEN min(window_end) OVER (PARTITION BY column_name) END AS added_in
FROM cells
