-- uses: floor_change_plan, eligible_units
WITH moves AS (
    SELECT *, CASE WHEN old_cpm BETWEEN 0.01 AND 500 THEN old_cpm::DECIMAL(20, 12) END AS present
    FROM floor_change_plan JOIN eligible_units USING (tenant_id, unit_idx, ad_unit_id)
), limited AS (
    SELECT *, printf('%.2f', if(present IS NULL, least(new_cpm, 1),
                                least(greatest(coalesce(new_cpm, old_cpm), ceil(present * 50) / 100),
                                      floor(present * 200) / 100))) AS cpm
    FROM moves
    WHERE new_cpm IS NOT NULL OR present IS NOT NULL
), entries AS (
    SELECT tenant_id, unit_idx, cpm, ad_unit_id, ad_unit_name,
           upper(replace(min(country), 'ß', 'SS')) AS country_group_name, list(country ORDER BY country) AS countries
    FROM limited
    GROUP BY ALL
)
SELECT tenant_id, unit_idx, cpm, ad_unit_id, ad_unit_name,
       row_number() OVER (PARTITION BY tenant_id, unit_idx ORDER BY country_group_name, cpm)::INTEGER - 1 AS floor_pos,
       country_group_name, countries
FROM entries
