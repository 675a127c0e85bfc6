WITH p AS (
  SELECT DISTINCT profit_center, prdha2, alternative_hierarchy FROM sku_master
  WHERE profit_center IS NOT NULL AND prdha2 IS NOT NULL AND alternative_hierarchy IS NOT NULL
)
SELECT profit_center, prdha2, alternative_hierarchy,
       CAST(ROW_NUMBER() OVER (ORDER BY profit_center, prdha2, alternative_hierarchy) AS INTEGER) AS rank
FROM p
