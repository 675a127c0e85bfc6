WITH missing_level AS (
  SELECT f.plan_version, f.sku, bool_or(s.sku IS NOT NULL) AS known, SUM(COALESCE(f.volume, 0)) AS volume
  FROM plan_facts f LEFT JOIN sku_master s ON f.sku = s.sku
  WHERE f.forecast AND (s.sku IS NULL OR s.condition_level IS NULL)
  GROUP BY f.plan_version, f.sku HAVING SUM(COALESCE(f.volume, 0)) <> 0
)
SELECT plan_version, sku, known, volume FROM missing_level
