-- uses: distinct_requests
WITH files AS (
    SELECT customer_id, app_id, platform, ad_type,
           concat('percentile/', customer_id, '/', app_id, '/', max(requested_at)::DATE, '/',
                  platform, '_', ad_type, '.json') AS obj_key
    FROM ad_requests
    GROUP BY customer_id, app_id, platform, ad_type
), markets AS (
    SELECT customer_id, app_id, platform, ad_type, country, count(*) AS n, list(revenue ORDER BY revenue) AS r
    FROM distinct_requests
    WHERE is_paid AND has_country
    GROUP BY ALL
)
SELECT customer_id, app_id, platform, ad_type, country, obj_key,
       row_number() OVER (PARTITION BY obj_key ORDER BY country)::INTEGER - 1 AS row_pos, n AS samples,
       r[(n * 1 + 9) // 10] AS p10, r[(n * 2 + 9) // 10] AS p20, r[(n * 3 + 9) // 10] AS p30,
       r[(n * 4 + 9) // 10] AS p40, r[(n * 5 + 9) // 10] AS p50, r[(n * 6 + 9) // 10] AS p60,
       r[(n * 7 + 9) // 10] AS p70, r[(n * 8 + 9) // 10] AS p80, r[(n * 9 + 9) // 10] AS p90
FROM markets JOIN files USING (customer_id, app_id, platform, ad_type)
