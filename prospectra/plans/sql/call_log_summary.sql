SELECT
    service,
    count(*) AS n_calls,
    count(*) FILTER (success) AS n_successes,
    n_successes / n_calls AS success_rate,
    avg(if(json_type(call, 'response_length') LIKE '%BIGINT', try_cast(call ->> 'response_length' AS BIGINT), NULL))
        AS mean_response_length,
    count(DISTINCT institution) AS n_institutions
FROM logged_calls
GROUP BY service
