-- uses: tenant_snapshots, snapshot_ladders, eligible_units
WITH counting AS (
    SELECT tenant_id, last_modified, min(obj_key) AS obj_key FROM tenant_snapshots GROUP BY ALL
), replayed AS (
    SELECT *, lead(last_modified) OVER (PARTITION BY tenant_id ORDER BY last_modified) AS replaced_at
    FROM counting
    WHERE obj_key IN (SELECT obj_key FROM snapshot_ladders)
), floors AS (
    SELECT tenant_id, unit_idx, country, cpm, last_modified, replaced_at,
           (lag(cpm) OVER cell = cpm AND lag(replaced_at) OVER cell = last_modified) IS NOT TRUE AS starts_run
    FROM replayed JOIN snapshot_ladders USING (obj_key) JOIN eligible_units USING (tenant_id)
    WHERE price_idx = unit_idx
    WINDOW cell AS (PARTITION BY tenant_id, unit_idx, country ORDER BY last_modified)
), runs AS (
    SELECT *, sum(starts_run::INTEGER) OVER (PARTITION BY tenant_id, unit_idx, country ORDER BY last_modified) AS run
    FROM floors
)
SELECT tenant_id, unit_idx, country, min(last_modified) AS valid_from,
       last(replaced_at ORDER BY last_modified) AS valid_to, cpm, count(*) AS snapshots
FROM runs
GROUP BY tenant_id, unit_idx, country, cpm, run
