SELECT
    ['field', 'governorate', NULL, 'all'][grouping(region, field) + 1] AS level,
    coalesce(region, '') AS governorate,
    coalesce(field, '') AS training_field,
    count(*) AS n_offerings,
    count(seats) AS n_with_capacity,
    coalesce(sum(seats), 0)::BIGINT AS total_seats
FROM (
    SELECT
        if(has_governorate, governorate, 'Unknown') AS region,
        if(has_field, training_field, 'Unknown') AS field,
        try_cast(regexp_extract(capacity_2025, '^[\s\v\x85\pZ]*([0-9]{1,9})[\s\v\x85\pZ]*$', 1) AS BIGINT) AS seats
    FROM current_records
)
GROUP BY ROLLUP (region, field)
