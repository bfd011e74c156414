-- uses: tenant_runs, tenant_run_status, eligible_units, merge_floors_into_units
WITH writers AS (
    SELECT concat('percentile/', customer_id, '/', app_id, '/uploads/ad_unit_configurations_',
                  platform, '_', ad_type, '.json') AS upload_key,
           max(tenant_id) AS tenant_id
    FROM tenant_runs JOIN tenant_run_status USING (tenant_id)
    WHERE status = 'OK'
    GROUP BY upload_key
)
SELECT upload_key, unit_idx AS doc_pos, u.id, u.name, disabled, m.bid_floors,
       ad_network_settings, frequency_capping_settings
FROM writers
JOIN eligible_units USING (tenant_id)
JOIN ad_units u USING (unit_pos)
JOIN merge_floors_into_units m USING (unit_pos)
