-- uses: tenant_runs, latest_snapshot, sound_records
WITH records AS (
    SELECT tenant_id, lower(ad_type) AS ad_type, sales_region, c.country, p50 * 1000 AS cpm
    FROM tenant_runs
    JOIN latest_snapshot USING (tenant_id)
    JOIN sound_records USING (obj_key)
    JOIN country_codes c ON c.country = country_lower
    WHERE p50 > 0
), areas AS (
    SELECT ad_type, sales_region, country, count(*) AS n, count(DISTINCT tenant_id) AS tenant_count,
           list(cpm ORDER BY cpm) AS cpms
    FROM records
    GROUP BY ad_type, ROLLUP (sales_region, country)
)
SELECT ad_type, CASE WHEN sales_region IS NULL THEN 'WORLD' WHEN country IS NULL THEN 'REGION' ELSE 'COUNTRY' END AS grain,
       coalesce(sales_region, 'ALL') AS sales_region, coalesce(country, 'ALL') AS country, n AS record_count, tenant_count,
       cpms[(n + 3) // 4] AS q25, cpms[(n + 1) // 2] AS q50, cpms[(3 * n + 3) // 4] AS q75
FROM areas
