-- uses: tenant_runs, eligible_units
WITH RECURSIVE touched AS (
    SELECT tenant_id, to_json([ad_unit_id]) AS thing FROM eligible_units
    UNION
    SELECT tenant_id, json_array(customer_id, app_id, platform, ad_type) FROM tenant_runs
), reached AS (
    SELECT tenant_id, tenant_id AS origin FROM tenants
    UNION
    SELECT other.tenant_id, origin
    FROM reached JOIN touched own USING (tenant_id) JOIN touched other ON other.thing = own.thing
)
SELECT tenant_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       row_number() OVER (PARTITION BY group_id ORDER BY tenant_id) AS run_order
FROM (SELECT tenant_id, min(origin) AS group_id FROM reached GROUP BY tenant_id)
