-- uses: tenant_runs, eligible_units
WITH matches AS (
    SELECT unit_pos, id, name,
           bool_or(t.package_name = u.package_name) AS same_package,
           bool_or(t.package_name = u.package_name AND lower(ad_type) = lower(ad_format)) AS same_format,
           bool_or(trim(lower(t.package_name), ' ') = trim(lower(u.package_name), ' ')
                   AND trim(lower(ad_type), ' ') = trim(lower(ad_format), ' ')) AS alike
    FROM ad_units u LEFT JOIN tenant_runs t USING (customer_id)
    GROUP BY ALL
)
SELECT unit_pos, id,
       CASE WHEN same_package IS NOT TRUE THEN 'NO_TENANT'
            WHEN contains(lower(name), 'pilot') IS NOT TRUE THEN 'NO_TOKEN'
            WHEN same_format IS NOT TRUE THEN 'OTHER_FORMAT'
            WHEN ends_with(name, '_1') THEN 'EXCLUDED_SUFFIX'
            ELSE 'ELIGIBLE' END AS reason,
       (SELECT count(*) FROM eligible_units e WHERE e.unit_pos = m.unit_pos) AS tenant_count,
       (reason <> 'ELIGIBLE' AND alike AND contains(lower(name), 'pilot') AND NOT ends_with(name, '_1')) IS TRUE AS near_miss
FROM matches m
