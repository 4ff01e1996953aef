SELECT
    record_id,
    CASE WHEN institution = table_institution THEN 'exact' WHEN institution_id IS NULL THEN 'none' ELSE 'normalized' END
        AS match_kind,
    count(institution_id) OVER (PARTITION BY record_id) AS n_candidates,
    institution_id,
    university_id,
    table_location
FROM keyed_records
LEFT JOIN (SELECT * FROM keyed_register WHERE institution_key <> '') AS register USING (site, institution_key)
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY institution <> table_institution, institution_id) = 1
