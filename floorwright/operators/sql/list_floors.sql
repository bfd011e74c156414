-- What every floor list that occurs anywhere gives each country.
-- uses: unit_version_history, audit_upload_ingest, unit_configurations
WITH lists AS (
    SELECT bid_floors FROM ad_units
    UNION SELECT bid_floors FROM unit_experiments
    UNION SELECT bid_floors FROM unit_version_history
    UNION SELECT bid_floors FROM audit_upload_ingest
    UNION SELECT bid_floors FROM unit_configurations
), entries AS (
    SELECT bid_floors, generate_subscripts(bid_floors, 1)::INTEGER - 1 AS entry_pos, unnest(bid_floors) AS entry FROM lists
), mentions AS (
    SELECT *, unnest(entry.countries.values) AS spelled
    FROM entries
    WHERE entry.countries.type = 'INCLUDE' AND regexp_full_match(entry.cpm, '-?[0-9]+(\.[0-9]+)?')
)
SELECT bid_floors, lower(replace(spelled, 'İ', 'i̇')) AS country, entry_pos, try_cast(entry.cpm AS DOUBLE) AS cpm,
       entry.country_group_name AS country_group_name
FROM mentions
WHERE spelled IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bid_floors, country ORDER BY entry_pos) = 1
