SELECT site, run_id, 'fetch' AS stage, outcome, count(*) AS n_links FROM fetch_and_archive GROUP BY ALL
UNION ALL
SELECT
    links.site,
    links.run_id,
    'parse',
    CASE WHEN html_length = 0 THEN 'no_html' WHEN ramz_code IS NULL OR bac_text IS NULL THEN 'bad_link' ELSE 'parsed' END,
    count(*)
FROM fetch_and_archive JOIN ramz_links AS links USING (link_id)
WHERE outcome = 'fetched'
GROUP BY ALL
