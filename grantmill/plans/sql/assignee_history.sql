WITH observations AS (
    SELECT a.assignee_id, a.assignee_organization AS organization, a.assignee_location_id AS location_id,
           doc_seq, released_at
    FROM (SELECT doc_seq, released_at, unnest(assignees) AS a, unnest(range(len(assignees))) AS place FROM releases)
    WHERE a.assignee_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_seq, a.assignee_id ORDER BY place) = 1
), changes AS (
    SELECT *, [organization, location_id] IS DISTINCT FROM
              lag([organization, location_id]) OVER (PARTITION BY assignee_id ORDER BY doc_seq) AS changed
    FROM observations
), versions AS (
    SELECT *, (sum(changed::INTEGER) OVER (PARTITION BY assignee_id ORDER BY doc_seq))::INTEGER AS version FROM changes
)
SELECT assignee_id, version, organization, location_id, min(doc_seq) AS from_seq,
       lead(min(doc_seq)) OVER (PARTITION BY assignee_id ORDER BY version) AS to_seq,
       arg_min(released_at, doc_seq) AS valid_from, count(*) AS observations
FROM versions
GROUP BY assignee_id, version, organization, location_id
