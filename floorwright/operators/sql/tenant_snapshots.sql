-- Each tenant's snapshots; `newer` counts those that are newer.
-- uses: tenant_runs, snapshot_validation
SELECT tenant_id, obj_key, last_modified, verdict,
       row_number() OVER (PARTITION BY tenant_id ORDER BY last_modified DESC, obj_key) - 1 AS newer
FROM tenant_runs
JOIN store_objects USING (customer_id, app_id)
JOIN snapshot_validation USING (obj_key)
WHERE ends_with(obj_key, platform || '_' || ad_type || '.json')
