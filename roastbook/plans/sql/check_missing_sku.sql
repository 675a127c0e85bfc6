WITH missing_sku AS (
  SELECT f.plan_version, f.sku, SUM(COALESCE(f.volume, 0)) AS volume, COUNT(*) AS rows
  FROM plan_facts f WHERE f.sku NOT IN (SELECT sku FROM sku_master WHERE sku IS NOT NULL)
  GROUP BY f.plan_version, f.sku HAVING SUM(COALESCE(f.volume, 0)) <> 0
)
SELECT plan_version, sku, volume, CAST(rows AS BIGINT) AS rows FROM missing_sku
