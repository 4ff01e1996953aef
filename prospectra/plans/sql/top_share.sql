SELECT
    university,
    n_records,
    (row_number() OVER (ORDER BY n_records DESC, university))::INT AS position,
    100 * n_records / sum(n_records) OVER () AS share_percent
FROM (
    SELECT university, count(*) AS n_records
    FROM detail_records
    WHERE university IS NOT NULL
    GROUP BY university
    ORDER BY n_records DESC, university
    LIMIT 10
)
