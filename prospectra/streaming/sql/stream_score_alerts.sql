SELECT
    site,
    ramz_code,
    bac_type,
    run_id,
    score::VARCHAR::DOUBLE AS cutoff,
    lag(run_id) OVER runs AS previous_run_id,
    (lag(score) OVER runs)::VARCHAR::DOUBLE AS previous_cutoff,
    if(score > lag(score) OVER runs, 'up', 'down') AS direction
FROM (
    SELECT site, ramz_code, bac_type, run_id, arg_max(cutoff, record_id) AS score
    FROM keyed_records
    WHERE cutoff IS NOT NULL
    GROUP BY ALL
)
WINDOW runs AS (PARTITION BY site, ramz_code, bac_type ORDER BY run_id)
QUALIFY lead(run_id) OVER runs IS NULL AND abs(score - lag(score) OVER runs) >= 5
