WITH d AS (
  SELECT DISTINCT dimension, member FROM (
    SELECT 'condition_customer' AS dimension, condition_customer AS member FROM customer_master
    UNION ALL SELECT 'brand', brand FROM sku_master
    UNION ALL SELECT 'profit_center', profit_center FROM sku_master
    UNION ALL SELECT 'prdha2', prdha2 FROM sku_master
    UNION ALL SELECT 'alternative_hierarchy', alternative_hierarchy FROM sku_master
  ) WHERE member IS NOT NULL
)
SELECT dimension, member, CAST(ROW_NUMBER() OVER (PARTITION BY dimension ORDER BY member) AS INTEGER) AS rank
FROM d
