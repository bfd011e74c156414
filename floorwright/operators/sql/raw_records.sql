-- The records of all well-formed snapshots, with their prices still as text.
-- uses: object_elements
SELECT obj_key, row_pos, json_keys(element) AS fields, element ->> '$."user.country"' AS country,
       json_extract_string(element, ['p10', 'p20', 'p30', 'p40', 'p50', 'p60', 'p70', 'p80', 'p90']) AS texts
FROM (
    SELECT obj_key, unnest(elements) AS element, generate_subscripts(elements, 1)::INTEGER - 1 AS row_pos
    FROM object_elements
    WHERE is_snapshot
)
