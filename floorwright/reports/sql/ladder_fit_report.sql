-- uses: eligible_units, price_ladders, unit_country_floors
WITH units AS (
    SELECT tenant_id, count(unit_idx) AS unit_count,
           count(*) FILTER (suffix <> (unit_idx + 2)::VARCHAR) AS misnumbered_units,
           count(*) FILTER (disabled) AS disabled_units
    FROM tenants LEFT JOIN eligible_units USING (tenant_id) LEFT JOIN ad_units USING (unit_pos)
    GROUP BY tenant_id
), steps AS (
    SELECT tenant_id, count(DISTINCT country) AS ladders, count(*) FILTER (price_idx >= unit_count) AS unused_steps
    FROM units LEFT JOIN price_ladders USING (tenant_id)
    GROUP BY tenant_id
), floors AS (
    SELECT t.tenant_id, count(f.cpm) AS served, count(*) FILTER (f.price < p.price) AS falling_floors,
           count(*) FILTER (f.cpm = p.cpm) AS repeated_floors
    FROM tenants t
    LEFT JOIN unit_country_floors f ON f.tenant_id = t.tenant_id
    LEFT JOIN unit_country_floors p ON p.tenant_id = f.tenant_id AND p.country = f.country AND p.unit_idx = f.unit_idx - 1
    GROUP BY t.tenant_id
)
SELECT units.*, ladders, unused_steps, unit_count * ladders - served AS unserved_pairs, falling_floors, repeated_floors
FROM units JOIN steps USING (tenant_id) JOIN floors USING (tenant_id)
