SELECT
    field,
    place AS position,
    if(field = 'score_history', 'map<string,string>', 'string') AS data_type,
    count(value) AS n_non_null,
    count(*) AS n_records
FROM record_cells
GROUP BY field, place
