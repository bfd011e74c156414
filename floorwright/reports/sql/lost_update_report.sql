-- uses: unit_version_history
WITH changes AS (
    SELECT v.update_id, v.id, v.version_no, unnest([
        CASE WHEN e.name IS NULL AND v.name IS DISTINCT FROM p.name THEN 'name' END,
        CASE WHEN e.disabled IS NULL AND v.disabled IS DISTINCT FROM p.disabled THEN 'disabled' END,
        CASE WHEN e.bid_floors IS NULL AND v.bid_floors IS DISTINCT FROM p.bid_floors THEN 'bid_floors' END,
        CASE WHEN e.ad_network_settings IS NULL AND v.ad_network_settings IS DISTINCT FROM p.ad_network_settings
             THEN 'ad_network_settings' END,
        CASE WHEN e.frequency_capping_settings IS NULL
                  AND v.frequency_capping_settings IS DISTINCT FROM p.frequency_capping_settings
             THEN 'frequency_capping_settings' END
    ]) AS setting
    FROM unit_version_history v
    JOIN unit_version_history p ON p.id = v.id AND p.version_no = v.version_no - 1
    JOIN unit_updates e ON e.update_id = v.update_id
)
SELECT DISTINCT * FROM changes WHERE setting IS NOT NULL
