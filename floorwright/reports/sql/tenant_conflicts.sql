-- uses: unit_configurations
SELECT ad_unit_id, count(*) AS writes, count(DISTINCT tenant_id) AS tenant_count,
       count(DISTINCT bid_floors) AS distinct_lists, max(tenant_id) AS winner_tenant_id,
       last(unit_idx ORDER BY tenant_id, unit_idx) AS winner_unit_idx
FROM unit_configurations
GROUP BY ad_unit_id
HAVING count(*) > 1
