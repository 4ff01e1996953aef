-- The institution register with its name keys.
SELECT
    *,
    translate(regexp_replace(university_name, '[\s\v\x85\pZ\x{640}]', '', 'g'), 'أإآى', 'اااي') AS university_key,
    translate(regexp_replace(table_institution, '[\s\v\x85\pZ\x{640}]', '', 'g'), 'أإآى', 'اااي') AS institution_key
FROM institutions
