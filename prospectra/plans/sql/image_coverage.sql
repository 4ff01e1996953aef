WITH listed AS (
    SELECT DISTINCT enrichment_id, site, image_list, entry ->> '$' AS path
    FROM (
        SELECT *, unnest(json_extract(json_extract(document, image_list), '$[*]')) AS entry
        FROM current_documents,
            unnest(['university_images', 'institution_images', 'specialization_images']) AS lists (image_list)
    )
    WHERE json_type(entry) = 'VARCHAR'
),
downloads AS (
    SELECT *
    FROM assets JOIN asset_type_audit USING (asset_id)
    QUALIFY row_number() OVER (PARTITION BY site, path ORDER BY downloaded_at DESC, asset_id DESC) = 1
)
SELECT
    enrichment_id,
    image_list,
    path,
    asset_id,
    CASE
        WHEN asset_id IS NULL THEN 'missing'
        WHEN detected_type NOT IN ('jpeg', 'png', 'gif') THEN 'not_image'
        WHEN truncated THEN 'truncated'
        WHEN downloaded_at < TIMESTAMPTZ '2023-08-01 00:00:00+00' THEN 'outdated'
        ELSE 'ok'
    END AS state
FROM listed LEFT JOIN downloads USING (site, path)
