-- uses: latest_snapshot, eligible_units, snapshot_entries
SELECT tenant_id, unit_idx, cpm, ad_unit_id, ad_unit_name, floor_pos, country_group_name, countries
FROM latest_snapshot
JOIN eligible_units USING (tenant_id)
JOIN snapshot_entries USING (obj_key, unit_idx)
