WITH
-- Each release once, with its date if that is a real day.
releases AS (
    SELECT *,
           CASE WHEN regexp_full_match(patent_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND patent_date >= '0001'
                THEN TRY_CAST(patent_date AS DATE) END AS grant_date,
           CASE WHEN regexp_full_match(patent_num_cited_by_us_patents, '[0-9]{1,9}')
                THEN TRY_CAST(patent_num_cited_by_us_patents AS INTEGER) END AS cited_by,
           assignees[1].assignee_id AS owner,
           cpcs[1].cpc_section_id AS main_section
    FROM patent_docs
    QUALIFY row_number() OVER (PARTITION BY doc_seq) = 1
),
-- The latest release of each patent, with the distinct non-null ids of its lists.
patents AS (
    SELECT *,
           CAST(year(grant_date) AS INTEGER) AS grant_year,
           list_distinct([a.assignee_id FOR a IN assignees]) AS holders,
           list_distinct([i.inventor_id FOR i IN inventors]) AS team,
           list_distinct([c.cpc_group_id FOR c IN cpcs]) AS group_ids,
           list_distinct([c.cpc_section_id FOR c IN cpcs]) AS section_ids
    FROM releases
    WHERE patent_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patent_number ORDER BY doc_seq DESC) = 1
),
dated_patents AS (SELECT * FROM patents WHERE grant_date IS NOT NULL),
-- The dated releases in which an assignee's name contains a text of the quarterly spec.
watched_releases AS (
    SELECT * FROM releases
    WHERE grant_date IS NOT NULL AND doc_seq IN (
        SELECT doc_seq
        FROM (SELECT doc_seq, unnest(assignees) AS assignee FROM releases)
        JOIN (SELECT unnest(spec_json ->> '$.q._and[2]._or[*]._contains.assignee_organization') AS text
              FROM query_specs WHERE spec_name = 'watchlist')
          ON contains(assignee.assignee_organization, text))
),
-- Each page, with its body as `reply` if that is one complete JSON object.
replies AS (
    SELECT *, coalesce(json_array_length(reply, '$.patents'), 0)::BIGINT AS length,
           CASE WHEN json_type(reply, '$.count') LIKE '%INT'
                THEN TRY_CAST(reply ->> '$.count' AS BIGINT) END AS stated_count,
           CASE WHEN json_type(reply, '$.total_patent_count') LIKE '%INT'
                THEN TRY_CAST(reply ->> '$.total_patent_count' AS BIGINT) END AS stated_total
    FROM (SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS reply
          FROM reply_pages)
),
raw_documents AS (
    SELECT page_id, window_end, fetched_at, unnest(reply -> '$.patents[*]') AS document,
           unnest(range(length))::INTEGER AS position
    FROM replies
),
-- The documents of the replies as rows of the patent table, and the elements of their lists.
landed_patents AS (
    SELECT page_id, window_end, fetched_at, position,
           unnest(json_transform(document, '{
               "patent_abstract": "VARCHAR", "patent_average_processing_time": "VARCHAR", "patent_date": "VARCHAR",
               "patent_kind": "VARCHAR", "patent_num_cited_by_us_patents": "VARCHAR", "patent_num_claims": "VARCHAR",
               "patent_num_combined_citations": "VARCHAR", "patent_num_foreign_citations": "VARCHAR",
               "patent_num_us_application_citations": "VARCHAR", "patent_num_us_patent_citations": "VARCHAR",
               "patent_number": "VARCHAR", "patent_processing_time": "VARCHAR", "patent_title": "VARCHAR",
               "patent_type": "VARCHAR", "patent_year": "VARCHAR"}')),
           document ->> '$.assignees[0].assignee_id' AS assignee_0_id,
           document ->> '$.inventors[0].inventor_id' AS inventor_0_id,
           document ->> '$.cpcs[0].cpc_group_id' AS cpc_0_group_id
    FROM raw_documents
),
landed_children AS (
    SELECT window_end, page_id, position, list, unnest(elements) AS child, unnest(range(len(elements))) AS item
    FROM (SELECT *, document -> list -> '$[*]' AS elements
          FROM raw_documents, (VALUES ('inventors'), ('assignees'), ('cpcs')) AS lists (list))
),
-- What each batch adds to the three entity tables: the last mention of each batch key.
batch_inventors AS (
    SELECT window_end, child ->> 'inventor_city' AS city, child ->> 'inventor_country' AS country,
           child ->> 'inventor_county' AS county, child ->> 'inventor_county_fips' AS county_fips,
           child ->> 'inventor_first_name' AS first_name, child ->> 'inventor_id' AS id,
           child ->> 'inventor_last_name' AS last_name, child ->> 'inventor_latitude' AS latitude,
           child ->> 'inventor_location_id' AS location_id, child ->> 'inventor_longitude' AS longitude,
           child ->> 'inventor_sequence' AS sequence, child ->> 'inventor_state' AS state,
           child ->> 'inventor_state_fips' AS state_fips, child ->> 'inventor_total_num_patents' AS total_num_patents
    FROM landed_children
    WHERE list = 'inventors'
    QUALIFY row_number() OVER (PARTITION BY window_end, id ORDER BY page_id DESC, position DESC, item DESC) = 1
),
batch_assignees AS (
    SELECT window_end, child ->> 'assignee_city' AS city, child ->> 'assignee_country' AS country,
           child ->> 'assignee_county' AS county, child ->> 'assignee_first_name' AS first_name,
           child ->> 'assignee_id' AS id, child ->> 'assignee_last_name' AS last_name,
           child ->> 'assignee_latitude' AS latitude, child ->> 'assignee_location_id' AS location_id,
           child ->> 'assignee_longitude' AS longitude, child ->> 'assignee_organization' AS organization,
           child ->> 'assignee_sequence' AS sequence, child ->> 'assignee_state' AS state,
           child ->> 'assignee_state_fips' AS state_fips,
           child ->> 'assignee_total_num_inventors' AS total_num_inventors,
           child ->> 'assignee_total_num_patents' AS total_num_patents, child ->> 'assignee_type' AS type
    FROM landed_children
    WHERE list = 'assignees'
    QUALIFY row_number() OVER (PARTITION BY window_end, id ORDER BY page_id DESC, position DESC, item DESC) = 1
),
batch_cpcs AS (
    SELECT window_end, page_id, position, item, child ->> 'cpc_category' AS category,
           child ->> 'cpc_group_id' AS group_id, child ->> 'cpc_section_id' AS section_id
    FROM landed_children
    WHERE list = 'cpcs'
    QUALIFY row_number() OVER (
        PARTITION BY window_end, group_id, section_id ORDER BY page_id DESC, position DESC, item DESC) = 1
),
-- The four stored tables as one, with the values of a row as a list.
stored_rows AS (
    SELECT 'patent' AS table_name, row_id, patent_number AS key_value,
           list_value(*COLUMNS(* EXCLUDE (row_id))) AS content FROM stored_patents
    UNION ALL SELECT 'inventor', row_id, id, list_value(*COLUMNS(* EXCLUDE (row_id))) FROM stored_inventors
    UNION ALL SELECT 'assignee', row_id, id, list_value(*COLUMNS(* EXCLUDE (row_id))) FROM stored_assignees
    UNION ALL SELECT 'cpc', row_id, group_id, list_value(*COLUMNS(* EXCLUDE (row_id))) FROM stored_cpcs
),
table_names AS (SELECT unnest(['patent', 'inventor', 'assignee', 'cpc']) AS table_name)
