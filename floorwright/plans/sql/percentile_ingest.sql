-- uses: sound_records
SELECT obj_key, row_pos, customer_id, app_id, last_modified, country,
       cpms[1] AS p10, cpms[2] AS p20, cpms[3] AS p30, cpms[4] AS p40, cpms[5] AS p50,
       cpms[6] AS p60, cpms[7] AS p70, cpms[8] AS p80, cpms[9] AS p90
FROM sound_records JOIN store_objects USING (obj_key)
WHERE kept
