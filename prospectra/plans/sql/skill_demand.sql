WITH jobs AS (
    SELECT
        enrichment_id,
        if(regexp_full_match(coalesce(city, ''), '[\s\v\x85\pZ]*'), 'Unknown', city) AS city,
        unnest(json_extract(document, '$.career_paths.entry_level_positions[*]')) AS job,
        generate_subscripts(json_extract(document, '$.career_paths.entry_level_positions[*]'), 1) AS job_number
    FROM current_documents
),
skills AS (
    SELECT DISTINCT * EXCLUDE (entry), lower(regexp_replace(entry ->> '$', '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS skill
    FROM (SELECT *, unnest(json_extract(job, '$.skills_required[*]')) AS entry FROM jobs)
    WHERE json_type(entry) = 'VARCHAR'
)
SELECT
    city,
    skill,
    count(*) AS n_positions,
    count(DISTINCT enrichment_id) AS n_programs,
    count(*) FILTER ((job ->> 'demand_level') = 'High') AS n_high_demand,
    avg(if(json_type(job, 'average_salary') LIKE '%BIGINT', try_cast(job ->> 'average_salary' AS BIGINT), NULL))
        AS mean_salary
FROM skills
WHERE skill <> ''
GROUP BY city, skill
