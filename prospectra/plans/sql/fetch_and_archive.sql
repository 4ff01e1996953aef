SELECT
    link_id,
    links.site,
    run_id,
    links.url,
    CASE
        WHEN response_id IS NULL THEN 'no_response'
        WHEN status IS NULL THEN 'error'
        WHEN status <> 200 THEN 'http_error'
        WHEN body IS NULL THEN 'no_body'
        ELSE 'fetched'
    END AS outcome,
    response_id,
    status,
    if(status = 200, length(body), NULL) AS html_length
FROM ramz_links AS links
LEFT JOIN (SELECT * FROM newest_captures WHERE method = 'GET' AND params IS NULL) AS captures USING (url)
