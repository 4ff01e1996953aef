SELECT
    site,
    ramz_code,
    CASE
        WHEN enrichment_id IS NULL THEN 'no_document'
        WHEN updated IS NULL THEN 'undated'
        WHEN updated < DATE '2024-08-01' THEN 'document_old'
        WHEN data_year IS NULL THEN 'no_statistics'
        WHEN data_year < 2024 THEN 'statistics_old'
    END AS reason,
    enrichment_id,
    (DATE '2025-08-01' - updated)::INT AS age_days
FROM (SELECT DISTINCT site, ramz_code FROM detail_records) AS programmes
LEFT JOIN (
    SELECT *, try_cast(regexp_extract(document ->> 'last_updated', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS updated
    FROM current_documents
) AS dated USING (site, ramz_code)
WHERE reason IS NOT NULL
