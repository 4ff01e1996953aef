SELECT
    site,
    ramz_code,
    ramz_id,
    ramz_url AS ramz_link,
    university_id,
    university AS university_name,
    bac_value AS bac_type_id,
    bac_type AS bac_type_name,
    training_field AS field_of_study,
    coalesce(scores, '') AS historical_scores,
    geographic_distribution AS seven_percent,
    measure AS table_criteria,
    institution AS table_institution,
    governorate AS table_location,
    specialization AS table_specialization
FROM current_records
LEFT JOIN (
    SELECT url AS ramz_url, bac_text AS bac_type, ramz_id, bac_value
    FROM ramz_links
    QUALIFY link_id = max(link_id) OVER (PARTITION BY url, bac_text)
) AS links USING (ramz_url, bac_type)
LEFT JOIN (
    SELECT site, university_key, min(university_id) AS university_id FROM keyed_register GROUP BY ALL
) AS universities USING (site, university_key)
LEFT JOIN (
    SELECT record_id, string_agg(score_year || '=' || regexp_extract(score_text, '[-+.0-9]+'), ';' ORDER BY score_year)
    FROM current_scores
    GROUP BY record_id
) AS histories (record_id, scores) USING (record_id)
WHERE has_university AND has_institution AND has_programme
