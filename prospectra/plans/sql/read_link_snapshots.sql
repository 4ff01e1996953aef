WITH snapshots AS (
    SELECT
        file_id,
        site,
        try_cast(content AS JSON) AS document,
        CASE
            WHEN json_type(document) IS DISTINCT FROM 'ARRAY' THEN 'invalid'
            WHEN json_array_length(document) = 0 THEN 'empty'
            WHEN list_distinct(json_type(document, '$[*]')) = ['OBJECT'] THEN 'ok'
            ELSE 'invalid'
        END AS file_state
    FROM data_files
    WHERE file_name GLOB '*ramz*.json'
),
elements AS (
    SELECT *, unnest(json_extract(document, '$[*]')) AS link,
        generate_subscripts(json_extract(document, '$[*]'), 1) AS position
    FROM snapshots
    WHERE file_state = 'ok'
    UNION ALL
    SELECT *, NULL, 0 FROM snapshots WHERE file_state <> 'ok'
)
SELECT
    file_id,
    position,
    site,
    file_state,
    if(json_type(link, 'ramz_code') = 'VARCHAR', link ->> 'ramz_code', NULL) AS ramz_code,
    if(json_type(link, 'ramz_id') = 'VARCHAR', link ->> 'ramz_id', NULL) AS ramz_id,
    if(json_type(link, 'url') = 'VARCHAR', link ->> 'url', NULL) AS url,
    if(json_type(link, 'bac_value') = 'VARCHAR', link ->> 'bac_value', NULL) AS bac_value,
    if(json_type(link, 'bac_text') = 'VARCHAR', link ->> 'bac_text', NULL) AS bac_text
FROM elements
