WITH children AS (
    SELECT table_name, window_end, page_id, position, unnest(elements) AS child, unnest(range(len(elements))) AS item
    FROM (SELECT *, document -> list -> '$[*]' AS elements
          FROM raw_documents,
               (VALUES ('ipc', 'ipcs'), ('uspc', 'uspcs'), ('examiner', 'examiners')) AS lists (table_name, list))
)
SELECT table_name, window_end,
       child ->> (table_name || '_section') AS section, child ->> (table_name || '_class') AS class,
       child ->> (table_name || '_mainclass_id') AS mainclass_id,
       child ->> (table_name || '_mainclass_title') AS mainclass_title, child ->> (table_name || '_id') AS id
FROM children
QUALIFY row_number() OVER (
    PARTITION BY table_name, window_end,
                 CASE table_name WHEN 'ipc' THEN [section, class] WHEN 'uspc' THEN [mainclass_id] ELSE [id] END
    ORDER BY page_id DESC, position DESC, item DESC) = 1
