-- Each programme's newest well-formed document.
SELECT *
FROM enrichment_documents
QUALIFY row_number() OVER (PARTITION BY site, ramz_code ORDER BY received_at DESC, enrichment_id DESC) = 1
