SELECT
    site,
    run_id,
    (row_number() OVER (PARTITION BY site, run_id ORDER BY link_id))::INT AS position,
    link_id, ramz_code, ramz_id, url, bac_value, bac_text
FROM ramz_links
QUALIFY position <= 5
