SELECT
    site,
    run_id,
    batch,
    (sum(count(*)) OVER so_far)::BIGINT AS n_processed,
    (sum(count(*) FILTER (outcome = 'fetched')) OVER so_far)::BIGINT AS n_successful,
    (sum(count(*) FILTER (outcome <> 'fetched')) OVER so_far)::BIGINT AS n_failed,
    (sum(count(*)) OVER (PARTITION BY site, run_id))::BIGINT AS n_total
FROM (
    SELECT *, (row_number() OVER (PARTITION BY site, run_id ORDER BY link_id) + 99) // 100 AS batch
    FROM fetch_and_archive
)
GROUP BY site, run_id, batch
WINDOW so_far AS (PARTITION BY site, run_id ORDER BY batch)
