SELECT table_name, row_id, key_value
FROM stored_rows AS this
WHERE NOT EXISTS (
    SELECT 1 FROM stored_rows AS later
    WHERE later.table_name = this.table_name AND later.key_value = this.key_value AND later.row_id > this.row_id)
