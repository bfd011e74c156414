-- uses: distinct_requests
WITH numbered AS (
    SELECT *, count(*) FILTER (is_paid) OVER (
                  PARTITION BY ad_unit_id, country_lower ORDER BY requested_at DESC, request_id DESC
              ) AS later_sales
    FROM distinct_requests
    WHERE ad_unit_id IS NOT NULL AND has_country AND applied_floor IS NOT NULL AND is_timely
)
SELECT first(request_id ORDER BY requested_at, request_id) AS first_request_id, ad_unit_id, country_lower AS country,
       min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS run_length,
       min(floor_cpm) AS min_floor, later_sales > 0 AS recovered
FROM numbered
WHERE NOT is_paid
GROUP BY ad_unit_id, country_lower, later_sales
HAVING count(*) >= 5
