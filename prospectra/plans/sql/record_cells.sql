-- One row per record and field, with the field's place. An empty score history reads as empty text.
SELECT
    record_id,
    site,
    run_id,
    unnest(range(1, 21))::INT AS place,
    unnest([
        'ramz_code', 'ramz_url', 'bac_type', 'university', 'governorate', 'institution', 'address', 'phone',
        'specialization', 'training_field', 'specializations', 'measure', 'capacity_2025', 'requires_test',
        'geographic_distribution', 'conditions', 'study_duration', 'last_oriented_score_2024',
        'score_history', 'extraction_timestamp'
    ]) AS field,
    unnest([
        ramz_code, ramz_url, bac_type, university, governorate, institution, address, phone, specialization,
        training_field, specializations, measure, capacity_2025, requires_test, geographic_distribution,
        conditions, study_duration, last_oriented_score_2024,
        repeat('entry', cardinality(score_history)::INT), extraction_timestamp
    ]) AS value
FROM detail_records
