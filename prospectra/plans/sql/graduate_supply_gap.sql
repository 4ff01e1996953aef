WITH sides AS (
    SELECT
        governorate AS place,
        tag,
        percentage * try_cast(regexp_extract(capacity_2025, '^[\s\v\x85\pZ]*([0-9]{1,9})[\s\v\x85\pZ]*$', 1) AS BIGINT)
            AS hundredths,
        0 AS posting
    FROM current_records JOIN document_sectors USING (site, ramz_code)
    WHERE percentage BETWEEN 1 AND 100 AND hundredths > 0
    UNION ALL
    SELECT governorate, tag, 0, 1 FROM dated_postings WHERE year(posted) = 2024
), cells AS (
    SELECT
        if(regexp_full_match(coalesce(place, ''), '[\s\v\x85\pZ]*-?[\s\v\x85\pZ]*'), 'Unknown', place) AS governorate,
        tag AS sector,
        sum(hundredths) AS supply,
        sum(posting) AS demand,
        nullif(sum(supply) OVER (PARTITION BY governorate), 0) AS all_supply,
        nullif(sum(demand) OVER (PARTITION BY governorate), 0) AS all_demand
    FROM sides
    WHERE tag IS NOT NULL
    GROUP BY governorate, tag
)
SELECT
    governorate,
    sector,
    supply / 100 AS graduates,
    demand::BIGINT AS n_postings,
    supply / all_supply AS supply_share,
    demand / all_demand AS demand_share,
    coalesce(['shortage', 'even', 'surplus'][sign(supply * all_demand - demand * all_supply) + 2], 'unknown') AS balance
FROM cells
