SELECT term, count(patent_number) AS patents,
       count(*) FILTER ('A' IN section_ids) AS section_a, count(*) FILTER ('B' IN section_ids) AS section_b,
       count(*) FILTER ('C' IN section_ids) AS section_c, count(*) FILTER ('D' IN section_ids) AS section_d,
       count(*) FILTER ('E' IN section_ids) AS section_e, count(*) FILTER ('F' IN section_ids) AS section_f,
       count(*) FILTER ('G' IN section_ids) AS section_g, count(*) FILTER ('H' IN section_ids) AS section_h,
       count(*) FILTER ('Y' IN section_ids) AS section_y,
       patents - count(*) FILTER (list_has_any(section_ids, string_split('ABCDEFGHY', ''))) AS unclassified
FROM (SELECT DISTINCT term, patent_number, section_ids
      FROM watch_terms
      LEFT JOIN (SELECT *, unnest(assignees) AS a FROM patents) ON contains(a.assignee_organization, term))
GROUP BY term
