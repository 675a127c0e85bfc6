WITH missing_price AS (
  SELECT f.plan_version, f.sku, f.period, SUM(COALESCE(f.volume, 0)) AS volume
  FROM plan_facts f JOIN sku_master s ON f.sku = s.sku
  WHERE f.forecast AND NOT EXISTS (
    SELECT 1 FROM price_lists p
    WHERE p.plan_version = f.plan_version AND p.period = f.period AND p.condition_level = s.condition_level)
  GROUP BY f.plan_version, f.sku, f.period HAVING SUM(COALESCE(f.volume, 0)) <> 0
)
SELECT plan_version, sku, period, sku || ' | ' || CAST(period AS VARCHAR) AS error_object, volume FROM missing_price
