SELECT
    site,
    bac_value,
    bac_text,
    link_id,
    replace(ramz_id, ramz_code, '') AS prefix,
    (left(ramz_code, 3) || '01')::INT AS start
FROM ramz_links
WHERE bac_value IS NOT NULL AND ramz_id IS NOT NULL AND regexp_full_match(ramz_code, '[0-9]{5}')
QUALIFY row_number() OVER (PARTITION BY site, bac_value ORDER BY link_id) = 1
