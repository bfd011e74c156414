-- uses: tenant_snapshots, sound_records
WITH sound AS (
    SELECT tenant_id, obj_key, row_number() OVER (PARTITION BY tenant_id ORDER BY newer) AS recency
    FROM tenant_snapshots
    WHERE verdict = 'OK'
    QUALIFY count(*) OVER (PARTITION BY tenant_id) >= 2
), firsts AS (
    SELECT tenant_id, recency, country, prices
    FROM sound JOIN sound_records USING (obj_key)
    WHERE kept
    QUALIFY row_number() OVER (PARTITION BY tenant_id, recency, country ORDER BY row_pos) = 1
), pairs AS (
    SELECT tenant_id, country, o.prices AS was, n.prices AS now
    FROM (FROM firsts WHERE recency = 2) o FULL JOIN (FROM firsts WHERE recency = 1) n USING (tenant_id, country)
)
SELECT tenant_id, country, CASE WHEN was IS NULL THEN 'NEW' WHEN now IS NULL THEN 'GONE' ELSE 'BOTH' END AS presence,
       was[5] * 1000 AS old_p50, now[5] * 1000 AS new_p50,
       list_max([greatest(was[k] / now[k], now[k] / was[k]) FOR k IN range(1, 10) IF was[k] > 0 AND now[k] > 0]) AS max_factor
FROM pairs
