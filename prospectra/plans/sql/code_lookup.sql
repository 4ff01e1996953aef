SELECT
    record_id,
    right(ramz_code, 3) AS program_code,
    program_name,
    program_name IS NOT NULL AS found,
    if(has_programme, programme_key, NULL)
        = translate(regexp_replace(program_name, '[\s\v\x85\pZ\x{640}]', '', 'g'), 'أإآى', 'اااي') AS name_agrees
FROM keyed_records LEFT JOIN program_codes ON program_codes.program_code = right(ramz_code, 3)
