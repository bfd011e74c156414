-- uses: latest_snapshot, snapshot_validation, eligible_units, unit_configurations
WITH counted AS (
    SELECT *,
           (SELECT count(*) FROM eligible_units e WHERE e.tenant_id = l.tenant_id) AS unit_count,
           (SELECT count(*) FROM unit_configurations c WHERE c.tenant_id = l.tenant_id) AS configured_units
    FROM latest_snapshot l LEFT JOIN snapshot_validation USING (obj_key)
)
SELECT tenant_id,
       CASE WHEN obj_key IS NULL THEN 'NO_PERCENTILES'
            WHEN verdict <> 'OK' THEN 'BAD_PERCENTILES'
            WHEN unit_count = 0 THEN 'NO_AD_UNITS'
            WHEN configured_units = 0 THEN 'NO_CONFIGURATIONS'
            ELSE 'OK' END AS status,
       obj_key, unit_count, configured_units
FROM counted
