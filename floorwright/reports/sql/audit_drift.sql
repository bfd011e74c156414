-- uses: tenant_runs, object_elements, audit_upload_ingest, eligible_units, list_floors
WITH copies AS (
    SELECT tenant_id, obj_key
    FROM tenant_runs JOIN object_elements USING (customer_id, app_id)
    WHERE elements IS NOT NULL
      AND ends_with(obj_key, '/uploads/ad_unit_configurations_' || platform || '_' || ad_type || '.json')
    QUALIFY row_number() OVER (PARTITION BY tenant_id ORDER BY last_modified DESC, obj_key) = 1
), sides AS (
    SELECT tenant_id, id AS ad_unit_id, 'AUDIT' AS side, bid_floors
    FROM copies JOIN audit_upload_ingest USING (obj_key)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tenant_id, id ORDER BY doc_pos) = 1
    UNION ALL
    SELECT tenant_id, id, 'LIVE', bid_floors
    FROM copies JOIN eligible_units USING (tenant_id) JOIN ad_units USING (unit_pos)
    QUALIFY row_number() OVER (PARTITION BY tenant_id, id ORDER BY unit_idx) = 1
), differing AS (
    SELECT tenant_id, ad_unit_id, country
    FROM sides JOIN list_floors USING (bid_floors)
    GROUP BY ALL
    HAVING count(*) = 1 OR min(cpm) <> max(cpm)
)
SELECT tenant_id, ad_unit_id,
       CASE WHEN min(side) = max(side) THEN 'ONLY_' || min(side)
            WHEN count(country) > 0 THEN 'FLOORS_DIFFER'
            ELSE 'SAME' END AS drift,
       CASE WHEN min(side) <> max(side) THEN count(DISTINCT country) END AS countries_differing
FROM sides LEFT JOIN differing USING (tenant_id, ad_unit_id)
GROUP BY tenant_id, ad_unit_id
