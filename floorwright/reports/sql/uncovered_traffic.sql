-- uses: tenant_runs, latest_snapshot, snapshot_ladders, distinct_requests
WITH traffic AS (
    SELECT tenant_id, country_lower, has_country, count(*) AS requests, sum(earned) AS revenue,
           sum(earned) / nullif(sum(sum(earned)) OVER (PARTITION BY tenant_id), 0) AS revenue_share
    FROM tenant_runs JOIN distinct_requests USING (customer_id, app_id, platform, ad_type)
    GROUP BY tenant_id, country_lower, has_country
), covered AS (
    SELECT tenant_id, country_lower FROM latest_snapshot JOIN snapshot_ladders USING (obj_key)
)
SELECT tenant_id, country_lower AS country, requests, revenue, revenue_share,
       row_number() OVER (PARTITION BY tenant_id ORDER BY requests DESC, country_lower)::INTEGER AS gap_rank
FROM traffic ANTI JOIN covered USING (tenant_id, country_lower)
WHERE has_country
