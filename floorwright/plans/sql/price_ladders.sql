-- uses: latest_snapshot, snapshot_ladders
SELECT tenant_id, country, price_idx, price, country_pos
FROM latest_snapshot JOIN snapshot_ladders USING (obj_key)
