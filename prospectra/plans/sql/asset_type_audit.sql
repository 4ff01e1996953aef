SELECT
    asset_id,
    CASE lower(regexp_extract(path, '\.[^.]*$'))
        WHEN '.jpg' THEN 'jpeg'
        WHEN '.jpeg' THEN 'jpeg'
        WHEN '.png' THEN 'png'
        WHEN '.gif' THEN 'gif'
        WHEN '.html' THEN 'html'
        WHEN '.htm' THEN 'html'
        ELSE 'other'
    END AS declared_type,
    CASE
        WHEN coalesce(octet_length(content), 0) = 0 THEN 'empty'
        WHEN starts_with(hex(content), 'FFD8FF') THEN 'jpeg'
        WHEN starts_with(hex(content), '89504E470D0A1A0A') THEN 'png'
        WHEN regexp_matches(content::VARCHAR, '^GIF8[79]a') THEN 'gif'
        WHEN regexp_matches(content::VARCHAR, '(?i)^( |\\x0[9A-D])*<(html|!doctype html)') THEN 'html'
        ELSE 'other'
    END AS detected_type,
    declared_type <> 'other' AND declared_type <> detected_type AS mismatch,
    coalesce(octet_length(content), 0) AS n_bytes,
    coalesce(length > n_bytes, false) AS truncated
FROM assets
