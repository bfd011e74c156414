-- uses: unit_version_history
SELECT id, name, disabled, bid_floors, ad_network_settings, frequency_capping_settings,
       version_no::BIGINT AS updates_applied, update_id AS last_update_id
FROM unit_version_history
WHERE valid_to IS NULL
