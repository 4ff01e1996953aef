SELECT DISTINCT link_id, response_id, status, (epoch_us(fetched_at) - epoch_us(collected_at)) // 1000000 AS delay_seconds
FROM ramz_links JOIN responses USING (url)
WHERE method = 'GET' AND params IS NULL AND epoch_us(fetched_at) - epoch_us(collected_at) BETWEEN 0 AND 86400000000
