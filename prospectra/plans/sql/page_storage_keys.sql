SELECT url, storage_key, count(*) OVER same_key AS n_urls, count(*) OVER same_key > 1 AS collides
FROM (
    SELECT DISTINCT url, replace(regexp_replace(url, '[/.]', '_', 'g'), ':', '') || '.html' AS storage_key
    FROM responses
    WHERE status = 200 AND body IS NOT NULL
)
WINDOW same_key AS (PARTITION BY storage_key)
