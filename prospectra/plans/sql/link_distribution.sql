SELECT *, (row_number() OVER (PARTITION BY site, run_id ORDER BY n_links DESC, track))::INT AS position
FROM (SELECT site, run_id, coalesce(bac_text, 'Unknown') AS track, count(*) AS n_links FROM ramz_links GROUP BY ALL)
