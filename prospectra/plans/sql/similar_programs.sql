WITH offerings AS (
    SELECT * FROM current_records WHERE cutoff IS NOT NULL AND has_programme AND has_institution AND has_track
)
SELECT
    own.record_id,
    (row_number() OVER (PARTITION BY own.record_id ORDER BY abs(other.cutoff - own.cutoff), other.record_id))::INT
        AS position,
    other.record_id AS other_record_id,
    (other.cutoff - own.cutoff)::VARCHAR::DOUBLE AS score_gap,
    CASE
        WHEN other.cutoff - own.cutoff > 5 THEN 'Higher'
        WHEN other.cutoff - own.cutoff < -5 THEN 'Lower'
        ELSE 'Similar'
    END AS admission_difficulty
FROM offerings AS own JOIN offerings AS other USING (bac_type, programme_key)
WHERE own.institution_key <> other.institution_key
QUALIFY position <= 3
