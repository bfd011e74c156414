-- uses: latest_snapshot, sound_records, unit_country_floors
WITH capped AS (
    SELECT *, list_transform(prices, lambda p: CASE WHEN p * 1000 > cap THEN cap - 100 ELSE p * 1000 END) AS steps
    FROM (SELECT *, unnest([200, 300, 500, 1000]) AS cap FROM latest_snapshot JOIN sound_records USING (obj_key))
), ladders AS (
    SELECT tenant_id, cap, country, list_filter(flatten(list(steps ORDER BY steps, row_pos)), lambda p: p IS NOT NULL) AS steps
    FROM capped
    GROUP BY tenant_id, cap, country
)
SELECT tenant_id, cap, count(*) AS floor_count, count(*) FILTER (printf('%.2f', steps[unit_idx + 1]) <> cpm) AS changed,
       avg(steps[unit_idx + 1]) AS mean_price, max(steps[unit_idx + 1]) AS max_price
FROM ladders JOIN unit_country_floors USING (tenant_id, country)
GROUP BY tenant_id, cap
