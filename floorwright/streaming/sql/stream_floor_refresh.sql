-- uses: floors_from_last_good_snapshot
SELECT * EXCLUDE (skipped) FROM floors_from_last_good_snapshot
