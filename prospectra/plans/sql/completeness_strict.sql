SELECT
    field,
    count(*) FILTER (value NOT IN ('', '-')) AS n_present,
    100 * n_present / count(*) AS percent,
    (row_number() OVER (ORDER BY n_present DESC, place))::INT AS position
FROM record_cells
WHERE place <= 18
GROUP BY field, place
