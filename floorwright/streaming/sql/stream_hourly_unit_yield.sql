-- uses: distinct_requests
SELECT ad_unit_id, date_trunc('hour', requested_at) AS hour_start, count(*) AS requests,
       count(*) FILTER (is_paid) AS paid, sum(earned) AS revenue, paid / requests AS fill_rate
FROM distinct_requests
WHERE ad_unit_id IS NOT NULL AND is_timely
GROUP BY ad_unit_id, hour_start
