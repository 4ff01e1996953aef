SELECT site, run_id, link_id, ramz_code, ramz_id, url, bac_value, bac_text
FROM ramz_links
QUALIFY row_number() OVER (PARTITION BY site, run_id, bac_value, ramz_code ORDER BY link_id) = 1
