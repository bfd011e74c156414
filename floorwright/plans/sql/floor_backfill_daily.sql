-- uses: tenant_snapshots, snapshot_entries, tenant_run_status
WITH runs AS (
    SELECT tenant_id, unit_count, unnest((SELECT list(DISTINCT last_modified::DATE) FROM store_objects)) AS run_day
    FROM tenant_run_status
), choices AS (
    SELECT r.*, arg_min(obj_key, newer) AS obj_key, arg_min(verdict, newer) AS verdict
    FROM runs r LEFT JOIN tenant_snapshots s ON s.tenant_id = r.tenant_id AND last_modified::DATE <= run_day
    GROUP BY ALL
)
SELECT tenant_id, run_day,
       CASE WHEN c.obj_key IS NULL THEN 'NO_PERCENTILES'
            WHEN verdict <> 'OK' THEN 'BAD_PERCENTILES'
            WHEN unit_count = 0 THEN 'NO_AD_UNITS'
            WHEN count(cpm) = 0 THEN 'NO_CONFIGURATIONS'
            ELSE 'OK' END AS status,
       c.obj_key, count(DISTINCT unit_idx) AS configured_units, count(cpm) AS floor_entries, avg(cpm::DOUBLE) AS mean_cpm
FROM choices c LEFT JOIN snapshot_entries e ON e.obj_key = c.obj_key AND unit_idx < unit_count
GROUP BY tenant_id, run_day, c.obj_key, verdict, unit_count
