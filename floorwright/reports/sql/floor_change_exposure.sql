-- uses: merge_floors_into_units, distinct_requests, list_floors
WITH written AS (
    SELECT DISTINCT id, set_by_tenant AS tenant_id, bid_floors FROM merge_floors_into_units WHERE set_by_tenant IS NOT NULL
), totals AS (
    SELECT id AS ad_unit_id, tenant_id, count(request_id) AS paid, coalesce(sum(earned), 0) AS revenue,
           count(*) FILTER (earned * 1000 < cpm) AS refused,
           coalesce(sum(earned) FILTER (earned * 1000 < cpm), 0) AS refused_revenue
    FROM written w
    LEFT JOIN distinct_requests r ON r.ad_unit_id = id AND is_paid
    LEFT JOIN list_floors f ON f.bid_floors = w.bid_floors AND f.country = country_lower
    GROUP BY id, tenant_id
)
SELECT *, refused_revenue / nullif(revenue, 0) AS refused_share FROM totals
