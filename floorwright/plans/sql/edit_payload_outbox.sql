-- uses: unit_version_history, current_units
SELECT update_id, version_no AS send_no, customer_id, id, platform, ad_format, package_name,
       v.name, v.disabled, v.bid_floors, v.ad_network_settings, v.frequency_capping_settings, extra_json
FROM unit_version_history v JOIN current_units USING (id)
WHERE version_no > 0
