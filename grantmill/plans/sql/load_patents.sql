SELECT * EXCLUDE (page_id, fetched_at, position) FROM landed_patents
