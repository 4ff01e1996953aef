SELECT
    link_id,
    left(ramz_id, -5) AS id_prefix,
    right(ramz_id, 5) AS id_code,
    CASE
        WHEN (ramz_code <> '' AND ramz_id <> '' AND url <> '' AND bac_value <> '' AND bac_text <> '') IS NOT TRUE
            THEN 'missing_field'
        WHEN NOT regexp_full_match(ramz_code, '[0-9]{5}') THEN 'bad_code'
        WHEN id_code <> ramz_code THEN 'code_mismatch'
        WHEN id_prefix NOT IN ('', bac_value) THEN 'track_mismatch'
        WHEN try(url_decode(replace(regexp_extract(query, '(?:^|&)id=([^&]+)', 1), '+', ' '))) IS DISTINCT FROM ramz_id
            THEN 'url_mismatch'
        WHEN row_number() OVER (PARTITION BY site, run_id, bac_value, ramz_code ORDER BY link_id) > 1 THEN 'repeat'
        ELSE 'ok'
    END AS verdict
FROM (SELECT *, regexp_extract(url, '^[^?#]*\?([^#]*)', 1) AS query FROM ramz_links)
