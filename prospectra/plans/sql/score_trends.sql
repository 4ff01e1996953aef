SELECT
    record_id,
    score_year,
    score,
    lag(score_year) OVER years AS previous_year,
    score - lag(score) OVER years AS change,
    CASE
        WHEN count(*) OVER history < 2 THEN NULL
        WHEN abs(regr_slope(score, score_year) OVER history) <= 1e-9 THEN 0
        ELSE regr_slope(score, score_year) OVER history
    END AS slope
FROM current_scores
WINDOW history AS (PARTITION BY record_id), years AS (PARTITION BY record_id ORDER BY score_year)
