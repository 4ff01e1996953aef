WITH numbers AS (SELECT score::VARCHAR::DECIMAL(30, 12) AS value FROM coerce_numeric),
span AS (
    SELECT min(value) - if(min(value) = max(value), 0.5, 0) AS low, max(value) + min(value) - 2 * low AS width
    FROM numbers
)
SELECT
    bin::INT AS bin,
    low + width * (bin - 1) / 20 AS lower_edge,
    low + width * bin / 20 AS upper_edge,
    count(*) FILTER (20 * (value - low) >= width * (bin - 1) AND (20 * (value - low) < width * bin OR bin = 20)) AS n_scores
FROM numbers, span, range(1, 21) AS bins (bin)
GROUP BY bins.bin, low, width
