SELECT
    site,
    ramz_code,
    prefix || ramz_code AS ramz_id,
    'https://' || site || '/ar/dynamique/filiere.php?id=' || prefix || ramz_code AS url,
    bac_value,
    bac_text
FROM (SELECT *, unnest(range(start, start + 1000))::VARCHAR AS ramz_code FROM group_seed) AS candidates
ANTI JOIN ramz_links USING (site, bac_value, ramz_code)
