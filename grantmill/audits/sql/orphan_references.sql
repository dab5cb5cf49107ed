WITH survivors AS (
    SELECT * FROM stored_patents QUALIFY patent_number IS NULL OR row_id = max(row_id) OVER (PARTITION BY patent_number)
), pointers AS (
    SELECT row_id, unnest(['assignee', 'inventor', 'cpc']) AS target, patent_number,
           unnest([assignee_0_id, inventor_0_id, cpc_0_group_id]) AS missing_key
    FROM survivors
)
SELECT * FROM pointers
WHERE missing_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stored_rows WHERE table_name = target AND key_value = missing_key)
