-- uses: tenant_runs, eligible_units, percentile_files_from_requests
WITH floors AS (
    SELECT *, [p10, p20, p30, p40, p50, p60, p70, p80, p90][unit_idx + 1] * 1000 AS price
    FROM tenant_runs
    JOIN percentile_files_from_requests USING (customer_id, app_id, platform, ad_type)
    JOIN eligible_units USING (tenant_id)
    WHERE unit_idx < 9
)
SELECT tenant_id, unit_idx, printf('%.2f', if(price > 500, 400, price)) AS cpm, ad_unit_id,
       upper(replace(min(country), 'ß', 'SS')) AS country_group_name,
       list(lower(replace(country, 'İ', 'i̇')) ORDER BY country) AS countries, sum(samples)::BIGINT AS samples
FROM floors
GROUP BY ALL
