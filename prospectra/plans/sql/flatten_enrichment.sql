WITH sectors AS (
    SELECT *, json_extract(employment, '$.employment_sectors[*]')[position] AS entry
    FROM (
        SELECT *, unnest(range(least(n_sectors, 1), n_sectors + 1))::INT AS position
        FROM (
            SELECT *, coalesce(json_array_length(employment, 'employment_sectors'), 0)::INT AS n_sectors
            FROM enrichment_documents
            WHERE json_type(employment) = 'OBJECT'
        )
    )
)
SELECT
    enrichment_id,
    position,
    if(json_type(entry, 'sector') = 'VARCHAR', entry ->> 'sector', NULL) AS sector,
    if(json_type(entry, 'percentage') LIKE '%BIGINT', try_cast(entry ->> 'percentage' AS BIGINT), NULL) AS percentage,
    rates[1] AS rate_6_months,
    rates[2] AS rate_12_months,
    rates[3] AS rate_24_months,
    starting_salary AS starting_salary_average,
    try_cast(data_year AS INT) AS data_year,
    coalesce(sum(percentage) OVER (PARTITION BY enrichment_id), 0)::BIGINT AS share_total,
    share_total = 100 AS shares_ok
FROM sectors
