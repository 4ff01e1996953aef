SELECT
    site,
    count(*) AS n_programs,
    count(enrichment_id) AS n_documents,
    count(*) FILTER ((document ->> 'verification_status') = 'Verified') AS n_verified,
    100 * n_verified / nullif(n_documents, 0) AS percent,
    n_documents > 0 AND 100 * n_verified >= 95 * n_documents AS passed
FROM (SELECT DISTINCT site, ramz_code FROM detail_records) LEFT JOIN current_documents USING (site, ramz_code)
GROUP BY site
