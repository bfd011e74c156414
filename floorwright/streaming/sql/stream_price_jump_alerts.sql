-- uses: tenant_snapshots, sound_records
WITH counting AS (
    SELECT tenant_id, last_modified, min(obj_key) AS obj_key FROM tenant_snapshots WHERE verdict = 'OK' GROUP BY ALL
), medians AS (
    SELECT tenant_id, obj_key, country, min(p50) AS price,
           lag(obj_key) OVER market AS previous_key, lag(min(p50)) OVER market AS previous
    FROM counting JOIN sound_records USING (obj_key)
    WHERE kept AND p50 > 0
    GROUP BY tenant_id, obj_key, last_modified, country
    WINDOW market AS (PARTITION BY tenant_id, country ORDER BY last_modified)
)
SELECT tenant_id, obj_key, country, previous_key, previous * 1000 AS previous_cpm, price * 1000 AS new_cpm,
       if(price > previous, 'UP', 'DOWN') AS direction
FROM medians
WHERE price > 2 * previous OR price < previous / 2
