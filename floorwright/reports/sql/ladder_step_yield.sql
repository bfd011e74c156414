-- uses: eligible_units, distinct_requests
WITH steps AS (
    SELECT tenant_id, unit_idx, ad_unit_id, count(request_id) AS requests, count(*) FILTER (is_paid) AS paid,
           coalesce(sum(earned), 0) AS revenue, avg(applied_floor) AS mean_floor
    FROM eligible_units LEFT JOIN distinct_requests USING (ad_unit_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (mean_floor), paid / nullif(requests, 0) AS fill_rate, 1000 * revenue / nullif(paid, 0) AS ecpm,
       mean_floor, revenue / nullif(sum(revenue) OVER (PARTITION BY tenant_id), 0) AS revenue_share
FROM steps
