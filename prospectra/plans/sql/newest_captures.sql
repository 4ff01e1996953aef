-- The newest capture of every request.
SELECT *
FROM responses
QUALIFY row_number() OVER (PARTITION BY url, method, params ORDER BY fetched_at DESC, response_id DESC) = 1
