-- uses: distinct_requests
WITH edits AS (
    SELECT DISTINCT update_id, ad_unit_id, requested_at AS edited_at
    FROM unit_updates
    WHERE bid_floors IS NOT NULL AND abs(epoch_us(received_at) - epoch_us(requested_at)) <= 86400000000
), nearby AS (
    SELECT update_id, e.ad_unit_id, is_paid, earned, requested_at < edited_at AS earlier
    FROM edits e
    LEFT JOIN distinct_requests r ON r.ad_unit_id = e.ad_unit_id AND is_timely
        AND requested_at >= edited_at - INTERVAL 24 HOURS AND requested_at < edited_at + INTERVAL 24 HOURS
)
SELECT update_id, ad_unit_id,
       count(*) FILTER (earlier) AS requests_before, count(*) FILTER (earlier AND is_paid) AS paid_before,
       coalesce(sum(earned) FILTER (earlier), 0) AS revenue_before,
       count(*) FILTER (NOT earlier) AS requests_after, count(*) FILTER (NOT earlier AND is_paid) AS paid_after,
       coalesce(sum(earned) FILTER (NOT earlier), 0) AS revenue_after
FROM nearby
GROUP BY update_id, ad_unit_id
