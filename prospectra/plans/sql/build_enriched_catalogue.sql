SELECT
    record_id,
    site,
    ramz_code,
    bac_type,
    enrichment_id,
    rates[2] AS employment_rate,
    starting_salary,
    city,
    if(json_type(document, 'verification_status') = 'VARCHAR', document ->> 'verification_status', NULL)
        AS verification_status,
    coalesce(n_images, 0) AS n_images,
    (5 * (n_filled + if(n_images > 0, 1, 0) + coalesce(list_sum(sections), 0)))::INT AS data_completeness
FROM current_records
LEFT JOIN current_documents USING (site, ramz_code)
JOIN (
    SELECT record_id, count(*) FILTER (place BETWEEN 4 AND 18 AND value NOT IN ('', '-')) AS n_filled
    FROM record_cells
    GROUP BY record_id
) AS filled USING (record_id)
