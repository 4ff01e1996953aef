SELECT
    field,
    count(*) FILTER (NOT regexp_full_match(coalesce(value, ''), '[\s\v\x85\pZ]*')) AS n_present,
    count(*) AS n_records,
    100 * n_present / n_records AS percent,
    (row_number() OVER (ORDER BY n_present DESC, place))::INT AS position
FROM record_cells
GROUP BY field, place
HAVING n_present > 0
