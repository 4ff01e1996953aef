SELECT site, run_id, row_number() OVER (PARTITION BY site, run_id ORDER BY link_id) AS position, * EXCLUDE (site, run_id)
FROM dedup_keep_first
