-- Each request once, with what the jobs ask of it.
SELECT DISTINCT *,
       coalesce(isfinite(revenue) AND revenue > 0, false) AS is_paid,
       CASE WHEN is_paid THEN revenue ELSE 0 END AS earned,
       CASE WHEN isfinite(floor_cpm) AND floor_cpm > 0 THEN floor_cpm END AS applied_floor,
       coalesce(regexp_matches(country, '[^\pZ\t-\r\x{85}\x{1c}-\x{1f}]'), false) AS has_country,
       lower(replace(country, 'İ', 'i̇')) AS country_lower,
       abs(epoch_us(received_at) - epoch_us(requested_at)) <= 86400000000 AS is_timely
FROM ad_requests
