SELECT
    student_id,
    (row_number() OVER (PARTITION BY student_id ORDER BY cutoff DESC, record_id))::INT AS position,
    record_id,
    cutoff::VARCHAR::DOUBLE AS cutoff,
    effective::DOUBLE AS effective_score
FROM (
    SELECT
        student_id,
        record_id,
        cutoff,
        try_cast(score::VARCHAR AS DECIMAL(5, 2))
            * if(geographic_distribution = 'نعم' AND students.governorate = offerings.governorate, 1.07, 1) AS effective
    FROM student_profiles AS students
    JOIN bac_tracks USING (bac_value)
    JOIN current_records AS offerings ON offerings.site = students.site AND bac_type = bac_text
    WHERE score BETWEEN 0 AND 220
        AND (regexp_full_match(coalesce(preferred_field, ''), '[\s\v\x85\pZ]*') OR training_field = preferred_field)
)
WHERE cutoff <= effective
QUALIFY position <= 5
