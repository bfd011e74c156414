-- Tenants with their defaults filled in.
SELECT * REPLACE (coalesce(platform, 'android') AS platform, coalesce(ad_type, 'reward') AS ad_type)
FROM tenants
