SELECT * EXCLUDE (row_id, window_end)
FROM (SELECT * FROM stored_inventors UNION ALL BY NAME SELECT * FROM batch_inventors)
QUALIFY id IS NULL OR row_number() OVER (PARTITION BY id ORDER BY window_end DESC NULLS LAST, row_id DESC) = 1
