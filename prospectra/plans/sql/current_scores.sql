-- The valid scores of the current records.
SELECT current_records.*, try_cast(year_text AS INT) AS score_year, score, score_text
FROM current_records JOIN validate_scores USING (record_id)
WHERE is_valid
