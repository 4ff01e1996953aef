SELECT
    site,
    run_id,
    field,
    n_records,
    100 * n_present / n_records AS percent,
    lag(100 * n_present / n_records) OVER runs AS previous_percent,
    coalesce(2 * n_present * lag(n_records) OVER runs < n_records * lag(n_present) OVER runs, false) AS collapsed
FROM (
    SELECT site, run_id, field, count(*) AS n_records, count(*) FILTER (value NOT IN ('', '-')) AS n_present
    FROM record_cells
    WHERE place BETWEEN 4 AND 18
    GROUP BY ALL
)
WINDOW runs AS (PARTITION BY site, field ORDER BY run_id)
