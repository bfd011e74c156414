-- The floor entries that every sound snapshot holds for each step.
-- uses: snapshot_ladders
SELECT obj_key, price_idx AS unit_idx, cpm,
       row_number() OVER (PARTITION BY obj_key, price_idx ORDER BY min(country_pos))::INTEGER - 1 AS floor_pos,
       upper(replace(min(country), 'ß', 'SS')) AS country_group_name,
       list(country_lower ORDER BY country) AS countries
FROM snapshot_ladders
GROUP BY obj_key, price_idx, cpm
