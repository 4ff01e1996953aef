WITH numbered AS (
    SELECT *, year(posted) * 4 + quarter(posted) - 1 AS number FROM dated_postings
), mentions AS (
    SELECT 'sector' AS kind, tag, number FROM numbered
    UNION ALL
    SELECT 'skill', unnest(skill_tags), number FROM numbered
), both_years AS (
    SELECT kind, tag, number, true AS is_now FROM mentions
    UNION ALL
    SELECT kind, tag, number + 4, false FROM mentions
)
SELECT
    kind,
    tag,
    (number // 4) || '-Q' || (number % 4 + 1) AS quarter,
    count(*) FILTER (is_now) AS n_postings,
    count(*) FILTER (NOT is_now) AS previous_postings,
    if(n_postings > previous_postings, 'up', 'down') AS direction
FROM both_years
WHERE tag <> '' AND number BETWEEN (SELECT min(number) + 4 FROM numbered) AND (SELECT max(number) FROM numbered)
GROUP BY kind, tag, number
HAVING abs(n_postings - previous_postings) >= greatest(5, previous_postings / 4)
