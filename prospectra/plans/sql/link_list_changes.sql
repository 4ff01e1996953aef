WITH steps AS (
    SELECT site, run_id, lag(run_id) OVER (PARTITION BY site ORDER BY run_id) AS previous_run_id
    FROM (SELECT DISTINCT site, run_id FROM ramz_links)
    QUALIFY previous_run_id IS NOT NULL
),
later AS (
    SELECT site, run_id, url, previous_run_id FROM steps JOIN ramz_links USING (site, run_id) WHERE url IS NOT NULL
),
earlier AS (
    SELECT steps.site, steps.run_id, url, previous_run_id
    FROM steps JOIN ramz_links AS links ON links.site = steps.site AND links.run_id = previous_run_id
    WHERE url IS NOT NULL
)
SELECT *, 'added' AS change FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
