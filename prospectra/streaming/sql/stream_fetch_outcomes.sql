SELECT
    site,
    method,
    date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start,
    count(*) AS n_requests,
    count(*) FILTER (status = 200) AS n_ok,
    count(*) FILTER (status <> 200) AS n_http_errors,
    count(*) FILTER (status IS NULL) AS n_network_errors,
    count(*) FILTER (status IN (429, 503)) AS n_throttled
FROM (SELECT DISTINCT * FROM responses)
GROUP BY ALL
