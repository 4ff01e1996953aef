WITH kept AS (
    SELECT site, ramz_code, bac_type, run_id, max(record_id) AS record_id, lag(max(record_id)) OVER runs AS previous_id
    FROM detail_records
    GROUP BY site, ramz_code, bac_type, run_id
    WINDOW runs AS (PARTITION BY site, ramz_code, bac_type ORDER BY run_id)
),
changes AS (
    SELECT kept.record_id, string_agg(cell.field, ',' ORDER BY cell.place) AS changed_fields
    FROM kept
    JOIN record_cells AS cell ON cell.record_id = kept.record_id
    JOIN record_cells AS previous ON previous.record_id = previous_id AND previous.place = cell.place
    WHERE cell.place BETWEEN 4 AND 18 AND cell.value IS DISTINCT FROM previous.value
    GROUP BY ALL
),
versioned AS (
    SELECT *, 1 + count(changed_fields) OVER (PARTITION BY site, ramz_code, bac_type ORDER BY run_id) AS version
    FROM kept LEFT JOIN changes USING (record_id)
)
SELECT
    site,
    ramz_code,
    bac_type,
    version::INT AS version,
    arg_min(record_id, run_id) AS record_id,
    min(run_id) AS valid_from,
    lead(min(run_id)) OVER (PARTITION BY site, ramz_code, bac_type ORDER BY version) AS valid_to,
    count(*) AS n_runs,
    coalesce(max(changed_fields), '') AS changed_fields
FROM versioned
GROUP BY site, ramz_code, bac_type, version
