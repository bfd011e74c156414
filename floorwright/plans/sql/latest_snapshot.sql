-- uses: tenant_snapshots
SELECT tenant_id, concat('percentile/', customer_id, '/', app_id, '/') AS key_prefix, count(obj_key) AS snapshots,
       arg_min(obj_key, newer) AS obj_key, max(last_modified) AS last_modified
FROM tenants LEFT JOIN tenant_snapshots USING (tenant_id)
GROUP BY tenant_id, customer_id, app_id
