-- The sector entries of the current documents, with their tags.
SELECT
    enrichment_id,
    site,
    ramz_code,
    percentage,
    nullif(lower(regexp_replace(sector, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '') AS tag
FROM flatten_enrichment JOIN current_documents USING (enrichment_id)
