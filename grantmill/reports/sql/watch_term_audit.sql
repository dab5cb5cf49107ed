SELECT term, count(DISTINCT patent_number) FILTER (contains(name, term)) AS patents,
       count(DISTINCT patent_number) FILTER (contains(lower(name), lower(term))) AS patents_any_case,
       count(DISTINCT patent_number) FILTER (
           regexp_matches(name, '(^|[^\p{L}\p{Nd}])' || regexp_escape(term) || '($|[^\p{L}\p{Nd}])')
       ) AS patents_whole_word,
       count(DISTINCT name) FILTER (contains(name, term)) AS spellings
FROM watch_terms
LEFT JOIN (SELECT patent_number, unnest([a.assignee_organization FOR a IN assignees]) AS name FROM patents)
       ON contains(name, term) OR contains(lower(name), lower(term))
GROUP BY term
