SELECT table_name, row_id, key_value, first(row_id) OVER last_first AS kept_row_id,
       content IS NOT DISTINCT FROM first(content) OVER last_first AS identical
FROM stored_rows
WHERE key_value IS NOT NULL
WINDOW last_first AS (PARTITION BY table_name, key_value ORDER BY row_id DESC)
QUALIFY row_id < kept_row_id
