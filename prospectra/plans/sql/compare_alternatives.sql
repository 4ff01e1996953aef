WITH merits AS (
    SELECT
        record_id,
        university,
        institution,
        json_extract(document, '$.program_details.practical_training') AS training,
        [
            try_cast(regexp_extract(capacity_2025, '^[\s\v\x85\pZ]*([0-9]{1,9})[\s\v\x85\pZ]*$', 1) AS DOUBLE),
            0,
            if(rates[2] BETWEEN 0 AND 100, rates[2], NULL),
            if(json_type(training, 'partner_companies') LIKE '%BIGINT', training ->> 'partner_companies', NULL)::BIGINT,
            -if(json_type(town, 'cost_of_living_index') LIKE '%BIGINT', town ->> 'cost_of_living_index', NULL)::BIGINT,
            list_position(['false', 'true'], (training -> 'internship_required')::VARCHAR)
        ] AS merit
    FROM current_records LEFT JOIN current_documents USING (site, ramz_code)
), signs AS (
    SELECT
        pair.* EXCLUDE (score_gap, admission_difficulty),
        other.university,
        other.institution,
        admission_difficulty,
        factor,
        if(
            factor = 'competition',
            list_position(['Higher', 'Similar', 'Lower'], admission_difficulty) - 2,
            other.merit[place] - own.merit[place]
        ) AS lead
    FROM similar_programs AS pair
    JOIN merits AS own ON own.record_id = pair.record_id
    JOIN merits AS other ON other.record_id = pair.other_record_id
    CROSS JOIN (
        VALUES (1, 'capacity'), (2, 'competition'), (3, 'employment'), (4, 'industry_connections'),
            (5, 'living_cost'), (6, 'practical_training')
    ) AS factors (place, factor)
)
SELECT
    * EXCLUDE (factor, lead),
    coalesce(string_agg(factor, ',' ORDER BY factor) FILTER (lead > 0), '') AS advantages,
    coalesce(string_agg(factor, ',' ORDER BY factor) FILTER (lead < 0), '') AS disadvantages,
    coalesce(string_agg(factor, ',' ORDER BY factor) FILTER (lead IS NULL), '') AS not_compared
FROM signs
GROUP BY ALL
