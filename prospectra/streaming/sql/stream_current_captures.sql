SELECT
    response_id,
    url,
    method,
    params,
    status,
    error,
    make_timestamp(epoch_us(fetched_at)) AS fetched_at,
    length(body) AS body_length
FROM newest_captures
