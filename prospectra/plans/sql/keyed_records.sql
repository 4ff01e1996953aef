-- The records with their cutoff, their name keys and which names they state.
SELECT
    * EXCLUDE (number),
    if(number BETWEEN 0 AND 220, number, NULL) AS cutoff,
    translate(regexp_replace(university, '[\s\v\x85\pZ\x{640}]', '', 'g'), 'أإآى', 'اااي') AS university_key,
    translate(regexp_replace(institution, '[\s\v\x85\pZ\x{640}]', '', 'g'), 'أإآى', 'اااي') AS institution_key,
    translate(regexp_replace(specialization, '[\s\v\x85\pZ\x{640}]', '', 'g'), 'أإآى', 'اااي') AS programme_key,
    NOT regexp_full_match(coalesce(bac_type, ''), '[\s\v\x85\pZ]*-?[\s\v\x85\pZ]*') AS has_track,
    NOT regexp_full_match(coalesce(university, ''), '[\s\v\x85\pZ]*-?[\s\v\x85\pZ]*') AS has_university,
    NOT regexp_full_match(coalesce(governorate, ''), '[\s\v\x85\pZ]*-?[\s\v\x85\pZ]*') AS has_governorate,
    NOT regexp_full_match(coalesce(institution, ''), '[\s\v\x85\pZ]*-?[\s\v\x85\pZ]*') AS has_institution,
    NOT regexp_full_match(coalesce(specialization, ''), '[\s\v\x85\pZ]*-?[\s\v\x85\pZ]*') AS has_programme,
    NOT regexp_full_match(coalesce(training_field, ''), '[\s\v\x85\pZ]*-?[\s\v\x85\pZ]*') AS has_field
FROM (
    SELECT *, try_cast(
        nullif(regexp_extract(last_oriented_score_2024, '^[\s\v\x85\pZ]*([+-]?[0-9]+(\.[0-9]+)?)[\s\v\x85\pZ]*$', 1), '')
        AS DECIMAL(30, 15)
    ) AS number
    FROM detail_records
)
