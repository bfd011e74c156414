SELECT lookup_id, l.ad_unit_id, e.ad_unit_id IS NOT NULL AS found, experiment_name, disabled,
       if(list_contains(field_list, 'bid_floors'), bid_floors, NULL) AS bid_floors,
       if(list_contains(field_list, 'ad_network_settings'), ad_network_settings, NULL) AS ad_network_settings,
       if(list_contains(field_list, 'disabled_ad_network_settings'), disabled_ad_network_settings, NULL)
           AS disabled_ad_network_settings,
       if(list_contains(field_list, 'frequency_capping_settings'), frequency_capping_settings, NULL)
           AS frequency_capping_settings,
       if(list_contains(field_list, 'segments'), segments, NULL) AS segments,
       if(list_contains(field_list, 'banner_refresh_settings'), banner_refresh_settings, NULL) AS banner_refresh_settings,
       if(list_contains(field_list, 'mrec_refresh_settings'), mrec_refresh_settings, NULL) AS mrec_refresh_settings
FROM unit_lookups l LEFT JOIN unit_experiments e ON l.ad_unit_id = e.ad_unit_id
WHERE doc_kind = 'experiment'
