-- uses: unit_configurations
WITH winners AS (
    SELECT * FROM unit_configurations
    QUALIFY row_number() OVER (PARTITION BY ad_unit_id ORDER BY tenant_id DESC, unit_idx DESC) = 1
)
SELECT unit_pos, id, name, coalesce(w.bid_floors, u.bid_floors) AS bid_floors, tenant_id AS set_by_tenant
FROM ad_units u LEFT JOIN winners w ON id = ad_unit_id
