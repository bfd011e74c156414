-- uses: unit_version_history, distinct_requests, list_floors
WITH in_force AS (
    SELECT r.*, bid_floors
    FROM distinct_requests r JOIN unit_version_history ON id = ad_unit_id
    WHERE test_group IS DISTINCT FROM 'test' AND (version_no = 0 OR valid_from <= requested_at)
    QUALIFY version_no = max(version_no) OVER (PARTITION BY request_id)
)
SELECT ad_unit_id, count(*) AS requests, count(cpm) AS floored,
       count(*) FILTER (coalesce(if(isnan(floor_cpm), 0, floor_cpm), 0) <> coalesce(cpm, 0)) AS mismatched,
       count(*) FILTER (is_paid AND revenue * 1000 < cpm) AS sold_below
FROM in_force r LEFT JOIN list_floors f ON f.bid_floors = r.bid_floors AND f.country = country_lower
GROUP BY ad_unit_id
