-- uses: apply_unit_updates
SELECT * FROM apply_unit_updates
