SELECT * EXCLUDE (row_id)
FROM (SELECT * FROM batch_assignees UNION ALL BY NAME SELECT * FROM stored_assignees)
QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY window_end DESC NULLS LAST, row_id DESC) = 1
