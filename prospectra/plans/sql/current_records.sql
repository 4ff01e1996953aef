-- Each offering's record of its latest run.
SELECT *
FROM keyed_records
QUALIFY row_number() OVER (PARTITION BY site, ramz_code, bac_type ORDER BY run_id DESC, record_id DESC) = 1
