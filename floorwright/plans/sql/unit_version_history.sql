-- uses: current_units
WITH RECURSIVE edits AS (
    SELECT *, row_number() OVER (PARTITION BY ad_unit_id ORDER BY requested_at, update_id)::INTEGER AS version_no,
           NOT (supplied.name IS NULL AND supplied.disabled IS NULL AND supplied.bid_floors IS NULL
                AND supplied.ad_network_settings IS NULL AND supplied.frequency_capping_settings IS NULL) AS own_copy
    FROM (SELECT DISTINCT * FROM unit_updates)
), versions AS (
    SELECT id, 0 AS version_no, NULL::BIGINT AS update_id, 'EXPORT' AS base_source, NULL::TIMESTAMP AS valid_from,
           name, disabled, bid_floors, ad_network_settings, frequency_capping_settings
    FROM current_units
    UNION ALL
    SELECT id, e.version_no, e.update_id, if(own_copy, 'SUPPLIED', 'CURRENT'), requested_at,
           coalesce(e.name, if(own_copy, supplied.name, v.name)),
           coalesce(e.disabled, if(own_copy, supplied.disabled, v.disabled)),
           coalesce(e.bid_floors, if(own_copy, supplied.bid_floors, v.bid_floors)),
           coalesce(e.ad_network_settings, if(own_copy, supplied.ad_network_settings, v.ad_network_settings)),
           coalesce(e.frequency_capping_settings,
                    if(own_copy, supplied.frequency_capping_settings, v.frequency_capping_settings))
    FROM versions v JOIN edits e ON ad_unit_id = id AND e.version_no = v.version_no + 1
)
SELECT id, version_no, update_id, base_source, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
       name, disabled, bid_floors, ad_network_settings, frequency_capping_settings
FROM versions
