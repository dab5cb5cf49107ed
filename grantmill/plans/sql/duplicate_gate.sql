WITH keys AS (
    SELECT table_name, count(*) AS n, count(key_value) AS keyed FROM stored_rows GROUP BY table_name, key_value
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS n_rows, coalesce(sum(n - keyed), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (keyed > 1) AS repeated_keys, coalesce(max(keyed) FILTER (keyed > 1), 0) AS gate_value,
       gate_value = 0 AS passed
FROM table_names LEFT JOIN keys USING (table_name)
GROUP BY table_name
