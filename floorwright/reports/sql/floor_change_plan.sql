-- uses: unit_configurations, eligible_units, list_floors
WITH planned AS (
    SELECT tenant_id, unit_idx, country, ad_unit_id, cpm AS new_cpm
    FROM unit_configurations JOIN list_floors USING (bid_floors)
), exported AS (
    SELECT tenant_id, unit_idx, country, ad_unit_id, cpm AS old_cpm
    FROM eligible_units
    JOIN ad_units USING (unit_pos)
    JOIN list_floors USING (bid_floors)
    SEMI JOIN unit_configurations USING (tenant_id, unit_idx)
)
SELECT tenant_id, unit_idx, country, ad_unit_id, old_cpm, new_cpm,
       CASE WHEN old_cpm IS NULL THEN 'ADDED'
            WHEN new_cpm IS NULL THEN 'REMOVED'
            WHEN new_cpm > old_cpm THEN 'RAISED'
            WHEN new_cpm < old_cpm THEN 'LOWERED'
            ELSE 'SAME' END AS change_kind
FROM exported FULL JOIN planned USING (tenant_id, unit_idx, country, ad_unit_id)
