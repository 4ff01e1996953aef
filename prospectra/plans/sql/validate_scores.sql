SELECT
    record_id,
    entry.key AS year_text,
    entry.value AS score_text,
    nullif(regexp_extract(entry.value, '^[\s\v\x85\pZ]*([+-]?[0-9]+(\.[0-9]+)?)[\s\v\x85\pZ]*$', 1), '')::DOUBLE AS score,
    score IS NULL AS not_numeric,
    coalesce(score < 0 OR score > 220, false) AS score_out_of_range,
    entry.key NOT IN (SELECT range::VARCHAR FROM range(2011, 2025)) AS year_out_of_range,
    score IS NOT NULL AND score BETWEEN 0 AND 220 AND regexp_full_match(entry.key, '201[1-9]|202[0-4]') AS is_valid
FROM (SELECT record_id, unnest(map_entries(score_history)) AS entry FROM detail_records)
