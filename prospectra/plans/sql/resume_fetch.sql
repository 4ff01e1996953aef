SELECT
    link_id,
    site,
    run_id,
    url,
    CASE WHEN raw_id IS NOT NULL THEN 'archived' WHEN outcome = 'fetched' THEN 'resumed' ELSE 'failed' END AS state,
    raw_id,
    if(state = 'resumed', response_id, NULL) AS response_id
FROM fetch_and_archive
SEMI JOIN raw_pages USING (site, run_id)
LEFT JOIN (
    SELECT site, run_id, ramz_info.url AS url, min(raw_id) AS raw_id
    FROM raw_pages
    WHERE html_content IS NOT NULL
    GROUP BY ALL
) AS archived USING (site, run_id, url)
