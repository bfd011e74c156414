-- uses: eligible_units, unit_configurations
WITH bases AS (
    SELECT tenant_id, ad_unit_id, arg_min(unit_pos, unit_idx) AS unit_pos FROM eligible_units GROUP BY ALL
)
SELECT tenant_id, unit_idx, id, platform, ad_format, package_name, name, disabled, c.bid_floors,
       ad_network_settings, frequency_capping_settings, extra_json
FROM unit_configurations c
JOIN bases USING (tenant_id, ad_unit_id)
JOIN ad_units USING (unit_pos)
