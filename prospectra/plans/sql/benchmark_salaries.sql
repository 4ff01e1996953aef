WITH jobs AS (
    SELECT
        enrichment_id,
        data_year,
        if(regexp_full_match(city, '[\s\v\x85\pZ]*-?[\s\v\x85\pZ]*'), NULL, city) AS city,
        unnest(json_extract(document, '$.career_paths.entry_level_positions[*]')) AS job,
        generate_subscripts(json_extract(document, '$.career_paths.entry_level_positions[*]'), 1)::INT AS position
    FROM current_documents
),
claims AS (
    SELECT
        * EXCLUDE (job),
        if(json_type(job, 'job_title') = 'VARCHAR', job ->> 'job_title', NULL) AS job_title,
        lower(regexp_replace(job_title, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS title,
        if(json_type(job, 'average_salary') LIKE '%BIGINT', try_cast(job ->> 'average_salary' AS BIGINT), NULL)
            AS claimed_salary
    FROM jobs
),
adverts AS (
    SELECT
        nullif(lower(regexp_replace(job_title, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '') AS title,
        year(posted)::INT AS year,
        governorate,
        salary
    FROM dated_postings
    WHERE salary > 0
),
dated AS (
    SELECT
        *,
        (SELECT max(year) FROM adverts WHERE adverts.title = claims.title AND year <= coalesce(data_year, year))
            AS market_year
    FROM claims
),
evidence AS (
    SELECT
        enrichment_id,
        position,
        job_title,
        claimed_salary,
        market_year,
        coalesce(list(salary ORDER BY salary) FILTER (governorate = city), []) AS in_city,
        coalesce(list(salary ORDER BY salary) FILTER (salary IS NOT NULL), []) AS in_market
    FROM dated LEFT JOIN adverts ON adverts.title = dated.title AND year = market_year
    GROUP BY ALL
),
used AS (SELECT *, if(len(in_city) >= 10, in_city, in_market) AS salaries FROM evidence)
SELECT
    * EXCLUDE (in_city, in_market, salaries),
    if(len(in_city) >= 10, 'city', 'market') AS basis,
    len(salaries) AS n_postings,
    if(n_postings >= 10, salaries[(n_postings + 9) // 10], NULL) AS p10,
    if(n_postings >= 10, salaries[(9 * n_postings + 9) // 10], NULL) AS p90,
    CASE
        WHEN coalesce(claimed_salary, 0) <= 0 THEN 'no_claim'
        WHEN n_postings < 10 THEN 'no_evidence'
        WHEN claimed_salary < p10 THEN 'low'
        WHEN claimed_salary > p90 THEN 'high'
        ELSE 'plausible'
    END AS verdict
FROM used
