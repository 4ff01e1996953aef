WITH codes AS (
    SELECT range::VARCHAR AS ramz_code
    FROM range(10101, 10204)
    WHERE range <= 10108 OR range BETWEEN 10118 AND 10124 OR range IN (10138, 10139, 10160, 10162, 10167)
        OR range BETWEEN 10190 AND 10195 OR range >= 10200
),
forms AS (
    SELECT bac_value, bac_text, ramz_code, [prefix, '', bac_value][form] || ramz_code AS ramz_id, min(form) AS form
    FROM bac_tracks, codes, range(1, 4) AS ranks (form)
    GROUP BY ALL
)
SELECT
    site,
    ramz_code,
    ramz_id,
    'https://' || site || '/ar/dynamique/filiere.php?id=' || ramz_id AS url,
    bac_value,
    bac_text,
    (row_number() OVER (PARTITION BY site, bac_value, ramz_code ORDER BY form))::INT AS form_rank
FROM (SELECT DISTINCT site FROM responses), forms
