SELECT
    institution_id,
    task,
    if(count(service) = 0, 'untried', 'retry') AS state,
    count(service) AS n_attempts,
    max(called_at) AS last_attempt
FROM (SELECT *, unnest(['description', 'web', 'images']) AS task FROM keyed_register) AS tasks
LEFT JOIN (SELECT * FROM logged_calls WHERE institution_key <> '') AS calls USING (site, institution_key, task)
GROUP BY institution_id, task
HAVING count(*) FILTER (success) = 0
