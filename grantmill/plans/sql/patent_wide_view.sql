SELECT patent_number, patent_date, patent_title,
       assignee_0_id, a.organization AS assignee_organization, a.country AS assignee_country,
       inventor_0_id, i.first_name AS inventor_first_name, i.last_name AS inventor_last_name,
       i.country AS inventor_country, cpc_0_group_id, c.section_id AS cpc_section_id
FROM (SELECT * FROM stored_patents QUALIFY row_id = max(row_id) OVER (PARTITION BY patent_number))
LEFT JOIN (SELECT * FROM stored_assignees QUALIFY row_id = max(row_id) OVER (PARTITION BY id)) AS a
       ON a.id = assignee_0_id
LEFT JOIN (SELECT * FROM stored_inventors QUALIFY row_id = max(row_id) OVER (PARTITION BY id)) AS i
       ON i.id = inventor_0_id
LEFT JOIN (SELECT * FROM stored_cpcs QUALIFY row_id = max(row_id) OVER (PARTITION BY group_id)) AS c
       ON c.group_id = cpc_0_group_id
WHERE patent_number IS NOT NULL
