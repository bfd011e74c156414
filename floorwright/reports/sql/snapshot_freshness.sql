-- uses: tenant_snapshots
WITH dated AS (
    SELECT *, split_part(obj_key, '/', 4) AS folder,
           CASE WHEN regexp_full_match(folder, '\d{4}-\d{2}-\d{2}') THEN try_cast(folder AS DATE) END AS folder_date,
           epoch_us(last_modified) AS micros,
           lag(epoch_us(last_modified)) OVER (PARTITION BY tenant_id ORDER BY newer) AS next_micros
    FROM tenant_snapshots
), summary AS (
    SELECT tenant_id,
           ((SELECT epoch_us(max(last_modified)) FROM store_objects) - max(micros)) // 3600000000 AS age_hours,
           max(next_micros - micros) // 3600000000 AS longest_gap_hours, count(DISTINCT folder_date) AS folder_days,
           max(folder_date) FILTER (newer = 0) AS picked_date, max(folder_date) AS last_date
    FROM tenants LEFT JOIN dated USING (tenant_id)
    GROUP BY tenant_id
)
SELECT tenant_id, age_hours, coalesce(age_hours >= 48, true) AS stale, longest_gap_hours, folder_days, picked_date,
       coalesce(last_date > picked_date, false) AS later_date_exists
FROM summary
