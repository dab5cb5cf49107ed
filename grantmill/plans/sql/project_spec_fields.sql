SELECT doc_seq, patent_number, patent_date, patent_title,
       [CASE WHEN a IS NOT NULL
             THEN {'assignee_id': a.assignee_id, 'assignee_organization': a.assignee_organization} END
        FOR a IN assignees] AS assignees,
       [CASE WHEN i IS NOT NULL THEN {'inventor_id': i.inventor_id} END FOR i IN inventors] AS inventors
FROM releases
