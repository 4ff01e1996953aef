SELECT university, n_records, position FROM top_share WHERE NOT regexp_full_match(coalesce(university, ''), '[\s\v\x85\pZ]*')
