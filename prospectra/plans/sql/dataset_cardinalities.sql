SELECT
    count(*) AS n_records,
    20 AS n_columns,
    count(DISTINCT university) AS n_universities,
    count(DISTINCT institution) AS n_institutions,
    count(DISTINCT bac_type) AS n_bac_types
FROM detail_records
