SELECT site, ramz_code, ramz_id, url, bac_value, bac_text
FROM candidate_grid JOIN answered_probes USING (url)
QUALIFY row_number() OVER (PARTITION BY site, bac_value, ramz_code ORDER BY form_rank) = 1
