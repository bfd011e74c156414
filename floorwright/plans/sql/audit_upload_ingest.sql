-- Holds for uploads whose values have the right types.
-- uses: object_elements
SELECT obj_key, doc_pos, last_modified, unnest(json_transform(element, '{
    "id": "VARCHAR", "ad_format": "VARCHAR", "package_name": "VARCHAR", "name": "VARCHAR", "disabled": "BOOLEAN",
    "bid_floors": [
        {"country_group_name": "VARCHAR", "cpm": "VARCHAR", "countries": {"type": "VARCHAR", "values": ["VARCHAR"]}}
    ],
    "ad_network_settings": [{"ad_network": "VARCHAR", "placement": "VARCHAR", "disabled": "BOOLEAN"}],
    "frequency_capping_settings": [{"cap_type": "VARCHAR", "max_ads": "INTEGER", "minute_gap": "INTEGER"}]
}'))
FROM (
    SELECT obj_key, last_modified, unnest(elements) AS element, generate_subscripts(elements, 1)::INTEGER - 1 AS doc_pos
    FROM object_elements
    WHERE is_upload
)
