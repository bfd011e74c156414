-- uses: tenant_runs
WITH eligible AS (
    SELECT tenant_id, unit_pos, id AS ad_unit_id, name AS ad_unit_name,
           coalesce(nullif(regexp_extract(name, '_0*([0-9]+)$', 1), ''), '0') AS suffix
    FROM tenant_runs JOIN ad_units USING (customer_id, package_name)
    WHERE lower(ad_format) = lower(ad_type) AND contains(lower(name), 'pilot') AND NOT ends_with(name, '_1')
)
SELECT tenant_id,
       row_number() OVER (PARTITION BY tenant_id ORDER BY length(suffix), suffix, unit_pos)::INTEGER - 1 AS unit_idx,
       unit_pos, ad_unit_id, ad_unit_name, suffix
FROM eligible
