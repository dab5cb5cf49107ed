SELECT window_end, page_id, position, document ->> 'patent_number' AS patent_number,
       document ->> 'patent_title' AS patent_title,
       [(a ->> 'assignee_id') FOR a IN json_transform(document -> 'assignees', '["JSON"]')] AS assignee_ids,
       [(i ->> 'inventor_id') FOR i IN json_transform(document -> 'inventors', '["JSON"]')] AS inventor_ids,
       [(c ->> 'cpc_group_id') FOR c IN json_transform(document -> 'cpcs', '["JSON"]')] AS cpc_group_ids
FROM raw_documents
