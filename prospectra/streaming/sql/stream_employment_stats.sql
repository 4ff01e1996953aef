SELECT
    site,
    count(*) AS n_programs,
    count(*) FILTER (rates[2] BETWEEN 0 AND 100) AS n_rated,
    avg(rates[2]) FILTER (rates[2] BETWEEN 0 AND 100) AS mean_rate,
    avg(starting_salary) FILTER (starting_salary > 0) AS mean_starting_salary
FROM current_documents
GROUP BY site
