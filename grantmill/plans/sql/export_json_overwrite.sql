SELECT * FROM stored_assignees QUALIFY id IS NULL OR row_id = max(row_id) OVER (PARTITION BY id)
