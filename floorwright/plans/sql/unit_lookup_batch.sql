-- uses: current_units
SELECT lookup_id, ad_unit_id, id IS NOT NULL AS found, list_aggregate(field_list, 'string_agg', ',') AS fields_param,
       ad_format, package_name, name, disabled,
       if(list_contains(field_list, 'bid_floors'), bid_floors, NULL) AS bid_floors,
       if(list_contains(field_list, 'ad_network_settings'), ad_network_settings, NULL) AS ad_network_settings,
       if(list_contains(field_list, 'frequency_capping_settings'), frequency_capping_settings, NULL)
           AS frequency_capping_settings
FROM unit_lookups LEFT JOIN current_units ON id = ad_unit_id
WHERE doc_kind = 'ad_unit'
