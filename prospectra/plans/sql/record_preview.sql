SELECT
    site,
    run_id,
    (row_number() OVER (PARTITION BY site, run_id ORDER BY record_id))::INT AS position,
    record_id,
    ramz_code,
    regexp_replace(university, '(?s)^(.{60}).+', '\1...') AS university,
    regexp_replace(institution, '(?s)^(.{60}).+', '\1...') AS institution,
    regexp_replace(specialization, '(?s)^(.{60}).+', '\1...') AS specialization,
    regexp_replace(bac_type, '(?s)^(.{60}).+', '\1...') AS bac_type,
    regexp_replace(last_oriented_score_2024, '(?s)^(.{60}).+', '\1...') AS last_oriented_score_2024
FROM detail_records
QUALIFY position <= 3
