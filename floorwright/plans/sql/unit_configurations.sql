-- uses: floor_update_all_tenants
SELECT tenant_id, unit_idx, ad_unit_id, ad_unit_name,
       list({'country_group_name': country_group_name, 'cpm': cpm, 'countries': {'type': 'INCLUDE', 'values': countries}}
            ORDER BY floor_pos) AS bid_floors
FROM floor_update_all_tenants
GROUP BY ALL
