SELECT
    'overview' AS section,
    unnest(['records', 'universities', 'institutions', 'bac_types']) AS item,
    unnest([n_records, n_universities, n_institutions, n_bac_types])::DOUBLE AS value
FROM dataset_cardinalities
WHERE n_records > 0
UNION ALL SELECT 'completeness', field, percent FROM completeness_strict
UNION ALL SELECT 'top_universities', university, share_percent FROM top_share
UNION ALL SELECT 'bac_types', bac_type, count(*) FROM detail_records GROUP BY bac_type
UNION ALL SELECT 'score_histogram', bin::VARCHAR, n_scores FROM score_histogram
