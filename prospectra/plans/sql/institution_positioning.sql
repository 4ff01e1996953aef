SELECT
    training_field,
    site,
    institution_key,
    count(*) AS n_offerings,
    median(cutoff)::VARCHAR::DOUBLE AS median_cutoff,
    rank() OVER (PARTITION BY training_field ORDER BY median(cutoff) DESC) AS selectivity_rank,
    count(*) OVER (PARTITION BY training_field) AS n_competitors,
    count(*) / sum(count(*)) OVER (PARTITION BY training_field) AS offering_share
FROM current_records
WHERE cutoff IS NOT NULL AND has_institution AND has_field
GROUP BY training_field, site, institution_key
