-- uses: current_units, list_floors
SELECT id, country, customer_id, entry_pos, cpm, country_group_name
FROM current_units JOIN list_floors USING (bid_floors)
