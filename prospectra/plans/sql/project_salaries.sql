WITH paid AS (
    SELECT tag, year(posted) AS year, ln(salary) AS pay FROM dated_postings WHERE salary > 0
), sector_trends AS (
    SELECT tag, regr_slope(pay, year) AS slope FROM paid GROUP BY tag HAVING count(DISTINCT year) > 1
), document_trends AS (
    SELECT enrichment_id, sum(percentage * slope) / sum(percentage) AS trend
    FROM document_sectors JOIN sector_trends USING (tag)
    WHERE percentage > 0
    GROUP BY enrichment_id
)
SELECT
    enrichment_id,
    projection_year,
    CASE
        WHEN coalesce(starting_salary, 0) <= 0 THEN 'no_salary'
        WHEN data_year BETWEEN 2000 AND 2025 THEN 'projected'
        ELSE 'no_year'
    END AS status,
    if(trend IS NULL, 'market', 'sectors') AS basis,
    exp(coalesce(trend, market_trend, 0)) AS annual_factor,
    if(status = 'projected', starting_salary * pow(annual_factor, projection_year - data_year), NULL) AS projected_salary
FROM (SELECT *, unnest([2025, 2027, 2030]) AS projection_year FROM current_documents)
LEFT JOIN document_trends USING (enrichment_id)
LEFT JOIN (SELECT regr_slope(pay, year) AS market_trend FROM paid HAVING count(DISTINCT year) > 1) ON true
