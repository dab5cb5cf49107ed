SELECT category, group_id, section_id,
       CASE WHEN group_id IS NOT NULL THEN count(DISTINCT section_id) OVER (PARTITION BY group_id) END AS sections_seen
FROM (SELECT * FROM stored_cpcs UNION ALL BY NAME SELECT * FROM batch_cpcs)
QUALIFY group_id IS NULL OR row_number() OVER (
    PARTITION BY group_id ORDER BY window_end DESC NULLS LAST, page_id DESC, position DESC, item DESC, row_id DESC) = 1
