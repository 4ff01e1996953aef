SELECT field, value, count(*) AS n_records, regexp_full_match(coalesce(value, ''), '[\s\v\x85\pZ]*') AS is_blank
FROM (SELECT bac_type, university FROM detail_records) UNPIVOT (value FOR field IN (bac_type, university))
GROUP BY field, value
