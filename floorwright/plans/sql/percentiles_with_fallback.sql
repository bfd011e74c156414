-- uses: distinct_requests
WITH markets AS (
    SELECT customer_id, app_id, platform, ad_type, c.country, sales_region,
           coalesce(list(revenue) FILTER (is_paid), []) AS own
    FROM distinct_requests JOIN country_codes c ON c.country = country_lower
    GROUP BY ALL
), pools AS (
    SELECT *, flatten(list(own) OVER (PARTITION BY customer_id, app_id, platform, ad_type, sales_region)) AS regional,
           flatten(list(own) OVER (PARTITION BY customer_id, app_id, platform, ad_type)) AS overall
    FROM markets
), chosen AS (
    SELECT *,
           CASE WHEN len(own) >= 30 THEN 'COUNTRY'
                WHEN len(regional) >= 30 THEN 'REGION'
                WHEN len(overall) > 0 THEN 'FEED'
                ELSE 'NONE' END AS basis,
           list_sort(CASE basis WHEN 'COUNTRY' THEN own WHEN 'REGION' THEN regional ELSE overall END) AS r, len(r) AS n
    FROM pools
)
SELECT customer_id, app_id, platform, ad_type, country, basis, n AS samples,
       r[(n * 1 + 9) // 10] AS p10, r[(n * 2 + 9) // 10] AS p20, r[(n * 3 + 9) // 10] AS p30,
       r[(n * 4 + 9) // 10] AS p40, r[(n * 5 + 9) // 10] AS p50, r[(n * 6 + 9) // 10] AS p60,
       r[(n * 7 + 9) // 10] AS p70, r[(n * 8 + 9) // 10] AS p80, r[(n * 9 + 9) // 10] AS p90
FROM chosen
