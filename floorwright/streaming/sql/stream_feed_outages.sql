-- uses: tenant_snapshots
WITH gaps AS (
    SELECT tenant_id, last_modified AS silent_since,
           lead(last_modified) OVER (PARTITION BY tenant_id ORDER BY last_modified) AS resumed_at
    FROM (SELECT DISTINCT tenant_id, last_modified FROM tenant_snapshots)
), spans AS (
    SELECT *, epoch_us(coalesce(resumed_at, (SELECT max(last_modified) FROM store_objects))) - epoch_us(silent_since) AS micros
    FROM gaps
)
SELECT tenant_id, silent_since, resumed_at, micros // 3600000000 AS silent_hours
FROM spans
WHERE micros > 48 * 3600000000
