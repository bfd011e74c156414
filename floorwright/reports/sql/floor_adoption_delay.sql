-- uses: unit_version_history, distinct_requests, list_floors
WITH floor_edits AS (
    SELECT id, update_id, bid_floors, valid_from, lag(bid_floors) OVER in_order AS previous,
           lead(valid_from) OVER in_order AS replaced_at
    FROM unit_version_history
    WHERE base_source != 'CURRENT' OR update_id IN (SELECT update_id FROM unit_updates WHERE bid_floors IS NOT NULL)
    WINDOW in_order AS (PARTITION BY id ORDER BY version_no)
    QUALIFY update_id IS NOT NULL
), changes AS MATERIALIZED (
    SELECT update_id, country, later.cpm
    FROM (SELECT update_id, country, cpm FROM floor_edits JOIN list_floors USING (bid_floors)) later
    FULL JOIN (SELECT update_id, country, cpm FROM floor_edits JOIN list_floors l ON l.bid_floors = previous) earlier
    USING (update_id, country)
    WHERE later.cpm IS DISTINCT FROM earlier.cpm
), paired AS (
    SELECT update_id, coalesce(nullif(floor_cpm, 'NaN'), 0) = coalesce(cpm, 0) AS complies,
           (epoch_us(requested_at) - epoch_us(valid_from)) // 1000000 AS delay
    FROM floor_edits
    JOIN changes c USING (update_id)
    JOIN distinct_requests r ON r.ad_unit_id = id AND r.country_lower = c.country
    WHERE test_group IS DISTINCT FROM 'test'
      AND requested_at >= valid_from AND (replaced_at IS NULL OR requested_at < replaced_at)
)
SELECT e.update_id, id AS ad_unit_id,
       (SELECT count(*)::INTEGER FROM changes c WHERE c.update_id = e.update_id) AS changed_countries,
       count(complies) AS requests, count(*) FILTER (complies) AS complied,
       min(delay) FILTER (complies) AS seconds_to_first_use, max(delay) FILTER (NOT complies) AS seconds_to_last_miss
FROM floor_edits e LEFT JOIN paired USING (update_id)
GROUP BY e.update_id, id
