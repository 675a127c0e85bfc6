WITH
xr AS (
  SELECT workbook, row, max(CASE WHEN col = 3 THEN value END) AS c3, max(CASE WHEN col = 4 THEN value END) AS c4,
         max(CASE WHEN col = 6 THEN value END) AS c6
  FROM sheet_cells
  WHERE sheet = 'Extract' AND row >= 5 AND workbook IN (SELECT workbook FROM submissions WHERE job = 'actuals')
  GROUP BY workbook, row
),
l AS (SELECT workbook, row, CASE WHEN (c6 IS NOT NULL AND c6 <> '') THEN c6 END AS label, CASE WHEN (c4 IS NOT NULL AND c4 <> '') THEN c4 END AS sku
      FROM xr WHERE (c3 IS NOT NULL AND c3 <> ''))
SELECT workbook, row, 'unknown invoice label' AS reason, label, sku FROM l
WHERE NOT COALESCE(label IN ('On Invoice', 'Off Invoice TAS', 'Off Invoice FIN'), false)
UNION ALL
SELECT workbook, row, 'unknown sku', label, sku FROM l
WHERE sku IS NULL OR sku NOT IN (SELECT sku FROM sku_master WHERE sku IS NOT NULL)
