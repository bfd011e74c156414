-- The ladder steps of every sound snapshot.
-- uses: sound_records
WITH ladders AS (
    SELECT obj_key, country, country_lower, min(row_pos) AS country_pos,
           list_filter(flatten(list(cpms ORDER BY cpms, row_pos)), lambda p: p IS NOT NULL) AS steps
    FROM sound_records
    WHERE kept
    GROUP BY ALL
)
SELECT *, printf('%.2f', price) AS cpm
FROM (SELECT * EXCLUDE (steps), generate_subscripts(steps, 1)::INTEGER - 1 AS price_idx, unnest(steps) AS price FROM ladders)
