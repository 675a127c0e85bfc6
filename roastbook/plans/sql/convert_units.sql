WITH unlocked AS (SELECT plan_version FROM plan_versions WHERE NOT COALESCE(lower(trim(locked)) = 'y', false))
SELECT f.country, f.period, f.source_type, f.sku, f.customer, COALESCE(f.volume, 0) AS volume,
       CASE WHEN s.weight_kg IS NULL OR s.weight_kg = 0 THEN 0 ELSE COALESCE(f.volume, 0) / s.weight_kg END AS pieces,
       CASE WHEN s.cups_per_kg IS NULL OR s.cups_per_kg = 0 THEN 0 ELSE COALESCE(f.volume, 0) * s.cups_per_kg END AS drinks,
       CASE WHEN s.discs_per_kg IS NULL OR s.discs_per_kg = 0 THEN 0 ELSE COALESCE(f.volume, 0) * s.discs_per_kg END AS discs
FROM plan_facts f LEFT JOIN sku_master s ON f.sku = s.sku
WHERE f.forecast AND f.plan_version IN (SELECT plan_version FROM unlocked)
