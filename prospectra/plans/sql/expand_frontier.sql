SELECT link_id, site, ramz_code, ramz_id, url, bac_value, bac_text, false AS added FROM ramz_links
UNION ALL
SELECT NULL, site, ramz_code, ramz_id, url, bac_value, bac_text, true
FROM unseen_candidates JOIN answered_probes USING (url)
