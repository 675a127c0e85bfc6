WITH dup AS (
  SELECT alternative_sku, COUNT(*) AS active_count FROM sku_master
  WHERE alternative_sku IS NOT NULL AND COALESCE(active, false)
  GROUP BY alternative_sku HAVING COUNT(*) > 1
)
SELECT v.plan_version, d.alternative_sku, CAST(d.active_count AS BIGINT) AS active_count
FROM plan_versions v CROSS JOIN dup d
