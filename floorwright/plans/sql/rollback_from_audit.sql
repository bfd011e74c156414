-- uses: audit_upload_ingest, current_units
SELECT u.id, obj_key, u.name, u.disabled, d.bid_floors
FROM audit_upload_ingest d
JOIN store_objects o USING (obj_key)
JOIN current_units u ON u.id = d.id AND u.customer_id = o.customer_id
WHERE d.bid_floors IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY u.id ORDER BY d.last_modified DESC, obj_key, doc_pos) = 1
    AND d.bid_floors IS DISTINCT FROM u.bid_floors
