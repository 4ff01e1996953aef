SELECT
    bac_type,
    if(has_field, training_field, 'Unknown') AS training_field,
    score_year,
    count(*) AS n_scores,
    min(score) AS min_score,
    max(score) AS max_score,
    avg(score) AS mean_score,
    median(score) AS median_score
FROM current_scores
GROUP BY 1, 2, 3
