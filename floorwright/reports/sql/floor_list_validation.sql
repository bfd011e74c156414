WITH entries AS (
    SELECT unit_pos, id, entry_pos, entry.countries.type AS kind, entry.countries.values AS countries,
           CASE WHEN regexp_full_match(entry.cpm, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(entry.cpm AS DOUBLE) END AS cpm
    FROM (SELECT *, generate_subscripts(bid_floors, 1)::INTEGER - 1 AS entry_pos, unnest(bid_floors) AS entry FROM ad_units)
), mentions AS (
    SELECT unit_pos, id, entry_pos, lower(replace(unnest(countries), 'İ', 'i̇')) AS country FROM entries
)
SELECT unit_pos, entry_pos, 'BAD_CPM' AS problem, id FROM entries WHERE cpm IS NULL
UNION SELECT unit_pos, entry_pos, 'OUT_OF_RANGE', id FROM entries WHERE cpm <= 0 OR cpm > 500
UNION SELECT unit_pos, entry_pos, 'NOT_INCLUDE', id FROM entries WHERE kind IS DISTINCT FROM 'INCLUDE'
UNION SELECT unit_pos, entry_pos, 'NO_COUNTRIES', id FROM entries WHERE coalesce(len(countries), 0) = 0
UNION SELECT unit_pos, entry_pos, 'UNKNOWN_COUNTRY', id FROM mentions ANTI JOIN country_codes USING (country)
UNION SELECT unit_pos, entry_pos, 'REPEATED_CPM', id FROM entries WHERE cpm IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY unit_pos, cpm ORDER BY entry_pos) > 1
UNION SELECT unit_pos, entry_pos, 'REPEATED_COUNTRY', id FROM mentions WHERE country IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY unit_pos, country ORDER BY entry_pos) > 1
