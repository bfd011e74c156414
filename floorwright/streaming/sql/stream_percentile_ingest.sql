-- uses: snapshot_validation, sound_records
SELECT v.obj_key, if(verdict = 'OK', 'LOADED', 'QUARANTINED') AS outcome, count(row_pos) AS stored_rows,
       coalesce(sum(list_count(cpms)), 0)::BIGINT AS stored_prices, max(list_max(cpms)) AS top_cpm
FROM snapshot_validation v LEFT JOIN sound_records r ON r.obj_key = v.obj_key AND kept
GROUP BY v.obj_key, verdict
