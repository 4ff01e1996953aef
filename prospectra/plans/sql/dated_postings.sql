-- The distinct postings with a possible date, with the tags of their sector and skills.
SELECT DISTINCT
    * EXCLUDE (sector, skills),
    make_timestamp(epoch_us(posted_at)) AS posted,
    nullif(lower(regexp_replace(sector, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '') AS tag,
    list_distinct([lower(regexp_replace(it, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) FOR it IN skills]) AS skill_tags
FROM job_postings
WHERE posted >= '2000-01-01' AND posted < '2025-08-01'
