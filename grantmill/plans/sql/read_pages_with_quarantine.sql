SELECT page_id,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
            WHEN reply IS NULL OR json_type(reply, '$.patents') NOT IN ('ARRAY', 'NULL') THEN 'unreadable'
            WHEN length = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN length ELSE 0 END AS documents,
       CASE WHEN status IN ('ok', 'empty') THEN stated_count END AS stated_count,
       CASE WHEN status IN ('ok', 'empty') THEN stated_total END AS stated_total
FROM replies
