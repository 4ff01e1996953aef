SELECT
    record_id,
    nullif(regexp_extract(last_oriented_score_2024, '^[\s\v\x85\pZ]*([+-]?[0-9]+(\.[0-9]+)?)[\s\v\x85\pZ]*$', 1), '')::DOUBLE
        AS score
FROM detail_records
WHERE score IS NOT NULL
