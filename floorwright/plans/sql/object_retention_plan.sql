-- uses: tenant_snapshots
WITH claims AS (SELECT obj_key, count(*) AS claimants, min(newer) AS newer FROM tenant_snapshots GROUP BY obj_key)
SELECT obj_key,
       CASE WHEN contains(obj_key, '/uploads/') THEN 'UPLOAD'
            WHEN NOT ends_with(obj_key, '.json') THEN 'STRAY'
            WHEN claimants IS NULL THEN 'UNCLAIMED'
            WHEN newer = 0 THEN 'IN_USE'
            ELSE 'SUPERSEDED' END AS object_role,
       coalesce(claimants, 0) AS tenant_count, strlen(body) AS size_bytes,
       object_role IN ('STRAY', 'UNCLAIMED', 'SUPERSEDED')
           AND last_modified + INTERVAL 336 HOURS < (SELECT max(last_modified) FROM store_objects) AS expired
FROM store_objects LEFT JOIN claims USING (obj_key)
