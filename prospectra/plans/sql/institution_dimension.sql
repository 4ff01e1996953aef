SELECT *, row_number() OVER (ORDER BY university_name, table_institution, table_location) AS position
FROM (
    SELECT DISTINCT university AS university_name, institution AS table_institution, governorate AS table_location
    FROM keyed_records
    WHERE has_university AND has_institution AND has_governorate
)
