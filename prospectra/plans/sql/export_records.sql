WITH flat AS (
    SELECT
        * EXCLUDE (site, run_id, score_history, extraction_timestamp),
        if(cardinality(score_history) = 0, '', array_to_string(
            [entry.key || '=' || coalesce(entry.value, '') FOR entry IN list_sort(map_entries(score_history))], ';'
        )) AS score_history,
        extraction_timestamp
    FROM detail_records
)
SELECT 'json' AS format, * FROM flat
UNION ALL
SELECT
    'csv',
    record_id,
    nullif(COLUMNS(* EXCLUDE (record_id, score_history, extraction_timestamp)), ''),
    score_history,
    nullif(extraction_timestamp, '')
FROM flat
