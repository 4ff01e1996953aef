-- One row per call in the distinct, well-formed logs.
SELECT
    site,
    service,
    task,
    json_extract(log, service) AS call,
    json_extract(log, 'test_university') AS about,
    json_extract(call, 'success')::VARCHAR IS NOT DISTINCT FROM 'true' AS success,
    coalesce(
        if(json_type(about, 'table_institution') = 'VARCHAR', about ->> 'table_institution', NULL),
        if(json_type(about, 'institution') = 'VARCHAR', about ->> 'institution', NULL)
    ) AS institution,
    translate(regexp_replace(institution, '[\s\v\x85\pZ\x{640}]', '', 'g'), 'أإآى', 'اااي') AS institution_key,
    try_cast(regexp_extract(log ->> 'timestamp', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$') AS TIMESTAMP) AS called_at
FROM (SELECT DISTINCT log_id, site, try_cast(payload AS JSON) AS log FROM call_logs),
    (VALUES
        ('gemini_analysis', 'description'),
        ('gemini_search_grounding', 'description'),
        ('web_search', 'web'),
        ('image_search', 'images'),
        ('university_image_search', 'images'),
        ('institution_image_search', 'images')
    ) AS services (service, task)
WHERE json_type(call) = 'OBJECT'
