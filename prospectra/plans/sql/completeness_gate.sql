SELECT
    site,
    field_group,
    target,
    sum(n_items)::BIGINT AS n_expected,
    coalesce(sum(n_found), 0)::BIGINT AS n_present,
    100 * n_present / n_expected AS percent,
    100 * n_present >= target * n_expected AS passed
FROM (
    SELECT
        site,
        unnest(['essential', 'enhanced', 'visual', 'career']) AS field_group,
        unnest([100, 85, 90, 80]) AS target,
        unnest([6, 2, 1, 2]) AS n_items,
        unnest([
            len([
                it FOR it IN [ramz_code, bac_type, university, governorate, institution, specialization]
                IF it NOT IN ('', '-')
            ]),
            sections[3] + sections[4],
            sign(n_images),
            sections[1] + sections[2]
        ]) AS n_found
    FROM current_records LEFT JOIN current_documents USING (site, ramz_code)
)
GROUP BY site, field_group, target
