-- uses: tenant_snapshots, sound_records
WITH medians AS (
    SELECT * FROM tenant_snapshots JOIN sound_records USING (obj_key) WHERE kept AND p50 > 0
), usuals AS (
    SELECT tenant_id, country, count(*) AS n, list(p50 ORDER BY p50)[(count(*) + 1) // 2] AS usual
    FROM medians
    GROUP BY tenant_id, country
)
SELECT tenant_id, obj_key, row_pos, country, p50 * 1000 AS p50_cpm, usual * 1000 AS usual_cpm, n AS sample_size,
       newer = 0 AS in_use
FROM medians JOIN usuals USING (tenant_id, country)
WHERE n >= 4 AND (p50 > 4 * usual OR p50 < usual / 4)
