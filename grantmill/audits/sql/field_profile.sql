WITH all_values AS (
    FROM (SELECT COLUMNS('^patent_.*') FROM releases) UNPIVOT INCLUDE NULLS (value FOR field IN (*))
    UNION ALL FROM (SELECT unnest(assignees, recursive := true) FROM releases)
              UNPIVOT INCLUDE NULLS (value FOR field IN (*))
    UNION ALL FROM (SELECT unnest(inventors, recursive := true) FROM releases)
              UNPIVOT INCLUDE NULLS (value FOR field IN (*))
    UNION ALL FROM (SELECT unnest(cpcs, recursive := true) FROM releases)
              UNPIVOT INCLUDE NULLS (value FOR field IN (*))
    UNION ALL FROM (SELECT unnest(ipcs, recursive := true) FROM releases)
              UNPIVOT INCLUDE NULLS (value FOR field IN (*))
    UNION ALL FROM (SELECT unnest(uspcs, recursive := true) FROM releases)
              UNPIVOT INCLUDE NULLS (value FOR field IN (*))
)
SELECT field, count(*) AS n_values, count(*) - count(value) AS n_null,
       count(*) FILTER (regexp_full_match(value, ' *')) AS n_blank, count(DISTINCT value) AS n_distinct,
       max(length(value))::INTEGER AS max_length
FROM all_values
GROUP BY field
