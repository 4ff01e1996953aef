-- Every enrichment version that is a JSON object, with the members that several results use.
WITH parsed AS (
    SELECT
        * EXCLUDE (payload),
        try_cast(payload AS JSON) AS document,
        json_extract(document, 'employment_data') AS employment,
        json_extract(employment, 'salary_statistics') AS pay,
        json_extract(document, '$.location_details.city_profile') AS town,
        [
            if(json_type(employment, member) = 'VARCHAR', json_extract_string(employment, member), NULL)
            FOR member IN ['employment_rate_6_months', 'employment_rate_12_months', 'employment_rate_24_months']
        ] AS rate_texts
    FROM enrichments
)
SELECT
    *,
    [
        nullif(regexp_extract(it, '^[\s\v\x85\pZ]*([+-]?[0-9]+(\.[0-9]+)?)[\s\v\x85\pZ]*%?[\s\v\x85\pZ]*$', 1), '')::DOUBLE
        FOR it IN rate_texts
    ] AS rates,
    if(json_type(pay, 'starting_salary_average') LIKE '%BIGINT', try_cast(pay ->> 'starting_salary_average' AS BIGINT), NULL)
        AS starting_salary,
    if(json_type(pay, 'data_year') LIKE '%BIGINT', try_cast(pay ->> 'data_year' AS BIGINT), NULL) AS data_year,
    if(json_type(town, 'name') = 'VARCHAR', town ->> 'name', NULL) AS city,
    list_sum([
        coalesce(json_array_length(document, member), 0)
        FOR member IN ['university_images', 'institution_images', 'specialization_images']
    ])::INT AS n_images,
    [
        (json_type(document, member) IS NOT DISTINCT FROM 'OBJECT')::INT
        FOR member IN ['employment_data', 'career_paths', 'location_details', 'program_details']
    ] AS sections
FROM parsed
WHERE json_type(document) = 'OBJECT'
