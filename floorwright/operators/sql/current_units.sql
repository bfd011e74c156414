-- The first listing of each ad unit id.
SELECT * FROM ad_units QUALIFY unit_pos = min(unit_pos) OVER (PARTITION BY id)
