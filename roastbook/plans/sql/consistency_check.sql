WITH dup AS (
  SELECT alternative_sku, COUNT(*) AS active_count FROM sku_master
  WHERE alternative_sku IS NOT NULL AND COALESCE(active, false)
  GROUP BY alternative_sku HAVING COUNT(*) > 1
), missing_sku AS (
  SELECT f.plan_version, f.sku, SUM(COALESCE(f.volume, 0)) AS volume, COUNT(*) AS rows
  FROM plan_facts f WHERE f.sku NOT IN (SELECT sku FROM sku_master WHERE sku IS NOT NULL)
  GROUP BY f.plan_version, f.sku HAVING SUM(COALESCE(f.volume, 0)) <> 0
), missing_weight AS (
  SELECT f.plan_version, f.sku, bool_or(s.sku IS NOT NULL) AS known, SUM(COALESCE(f.volume, 0)) AS volume
  FROM plan_facts f LEFT JOIN sku_master s ON f.sku = s.sku
  WHERE f.forecast AND (s.sku IS NULL OR s.weight_kg IS NULL OR s.weight_kg = 0)
  GROUP BY f.plan_version, f.sku HAVING SUM(COALESCE(f.volume, 0)) <> 0
), missing_level AS (
  SELECT f.plan_version, f.sku, bool_or(s.sku IS NOT NULL) AS known, SUM(COALESCE(f.volume, 0)) AS volume
  FROM plan_facts f LEFT JOIN sku_master s ON f.sku = s.sku
  WHERE f.forecast AND (s.sku IS NULL OR s.condition_level IS NULL)
  GROUP BY f.plan_version, f.sku HAVING SUM(COALESCE(f.volume, 0)) <> 0
), missing_price AS (
  SELECT f.plan_version, f.sku, f.period, SUM(COALESCE(f.volume, 0)) AS volume
  FROM plan_facts f JOIN sku_master s ON f.sku = s.sku
  WHERE f.forecast AND NOT EXISTS (
    SELECT 1 FROM price_lists p
    WHERE p.plan_version = f.plan_version AND p.period = f.period AND p.condition_level = s.condition_level)
  GROUP BY f.plan_version, f.sku, f.period HAVING SUM(COALESCE(f.volume, 0)) <> 0
)
SELECT DISTINCT * FROM (
  SELECT v.plan_version, d.alternative_sku AS error_object, 'Alternative SKU has more than one active SKU' AS error_type
  FROM plan_versions v CROSS JOIN dup d
  UNION ALL SELECT plan_version, sku, 'SKU is missing' FROM missing_sku
  UNION ALL SELECT plan_version, sku, 'Missing Weight In KG' FROM missing_weight
  UNION ALL SELECT plan_version, sku, 'Missing SalesConditionLevel' FROM missing_level
  UNION ALL SELECT plan_version, sku || ' | ' || CAST(period AS VARCHAR), 'Missing FAP' FROM missing_price
)
