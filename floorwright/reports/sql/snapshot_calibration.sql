-- uses: tenant_runs, tenant_snapshots, sound_records, distinct_requests
WITH paired AS (
    SELECT tenant_id, request_id, country, revenue, arg_min(obj_key, newer) AS obj_key
    FROM tenant_runs
    JOIN distinct_requests USING (customer_id, app_id, platform, ad_type)
    JOIN tenant_snapshots USING (tenant_id)
    WHERE is_paid AND has_country AND verdict = 'OK' AND last_modified <= requested_at
    GROUP BY ALL
), firsts AS (
    SELECT obj_key, country, arg_min(prices, row_pos) AS prices FROM sound_records GROUP BY ALL
), compared AS (
    SELECT tenant_id, revenue, unnest(prices) AS price, generate_subscripts(prices, 1)::INTEGER * 10 AS pct
    FROM paired JOIN firsts USING (obj_key, country)
)
SELECT tenant_id, pct, count(*) AS requests, count(*) FILTER (revenue <= price) AS at_or_below,
       at_or_below / requests AS observed_share
FROM compared
WHERE price IS NOT NULL
GROUP BY tenant_id, pct
