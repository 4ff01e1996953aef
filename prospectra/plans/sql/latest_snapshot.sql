SELECT site, position, file_id, ramz_code, ramz_id, url, bac_value, bac_text
FROM read_link_snapshots
WHERE file_state = 'ok' AND file_id IN (
    SELECT arg_max(file_id, (created_at, file_id)) FROM data_files WHERE file_name GLOB '*ramz*.json' GROUP BY site
)
