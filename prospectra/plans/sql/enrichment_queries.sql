SELECT
    institution_id,
    service,
    trim(regexp_replace(pieces, '[\s\v\x85\pZ]+', ' ', 'g'), ' ') AS search_text,
    institution_id = min(institution_id) OVER (PARTITION BY service, search_text) AS is_first
FROM (
    SELECT
        institution_id,
        concat_ws(' ', university_name, table_location, 'campus') AS image_search,
        concat_ws(' ', university_name, table_location, 'campus building') AS university_image_search,
        concat_ws(' ', table_institution, table_location, 'building') AS institution_image_search,
        concat_ws(' ', table_institution, table_location) AS web_search
    FROM institutions
) UNPIVOT (pieces FOR service IN (image_search, university_image_search, institution_image_search, web_search))
