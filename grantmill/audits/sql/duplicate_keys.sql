SELECT table_name, key_value, count(*) AS n_rows, count(DISTINCT content) AS n_versions,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM stored_rows
GROUP BY table_name, key_value
HAVING count(key_value) > 1
