-- uses: eligible_units, price_ladders
SELECT tenant_id, unit_idx, country, ad_unit_id, price, printf('%.2f', price) AS cpm
FROM eligible_units JOIN price_ladders USING (tenant_id)
WHERE price_idx = unit_idx
