WITH
ap AS (
  SELECT workbook, sheet, row, CASE WHEN (label IS NOT NULL AND label <> '') THEN label END AS label, cells FROM (
    SELECT c.workbook, c.sheet, c.row, max(CASE WHEN c.col = 4 THEN c.value END) AS label,
           max(CASE WHEN c.col = 5 THEN c.value END) AS needs,
           CAST(SUM(CASE WHEN col BETWEEN 6 AND 17 AND NULLIF((CASE WHEN regexp_full_match(trim(value), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(value) AS DOUBLE) END), 0) IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS cells
    FROM sheet_cells c
    WHERE c.workbook IN (SELECT workbook FROM submissions WHERE job IN ('ap_budget', 'ap_actuals_forecast')) AND c.sheet = 'A&P' AND c.row >= 3
    GROUP BY c.workbook, c.sheet, c.row)
  WHERE (needs IS NOT NULL AND needs <> '') AND NOT COALESCE(label IN ('Adv Work Media', 'Adv Non Work Med', 'Brewer Support', 'Promotion Other'), false)
),
sga AS (
  SELECT workbook, sheet, row, CASE WHEN (label IS NOT NULL AND label <> '') THEN label END AS label, cells FROM (
    SELECT c.workbook, c.sheet, c.row, max(CASE WHEN c.col = 1 THEN c.value END) AS label,
           max(CASE WHEN c.col = 1 THEN c.value END) AS needs,
           CAST(SUM(CASE WHEN col BETWEEN 2 AND 13 AND NULLIF((CASE WHEN regexp_full_match(trim(value), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(value) AS DOUBLE) END), 0) IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS cells
    FROM sheet_cells c
    WHERE c.workbook IN (SELECT workbook FROM submissions WHERE job IN ('sga_budget')) AND c.sheet = 'SGA' AND c.row >= 3
    GROUP BY c.workbook, c.sheet, c.row)
  WHERE (needs IS NOT NULL AND needs <> '') AND NOT COALESCE(label IN ('Selling - Field', 'Selling - Office', 'Marketing', 'Research & Development expenses', 'Central design expenses', 'Finance expenses', 'Strategy expenses', 'Human resources expenses', 'Communication expenses', 'IT expenses', 'Legal expenses', 'General Management expenses', 'Operations expenses'), false)
),
aop AS (
  SELECT workbook, sheet, row, CASE WHEN (label IS NOT NULL AND label <> '') THEN label END AS label, cells FROM (
    SELECT c.workbook, c.sheet, c.row, max(CASE WHEN c.col = 3 THEN c.value END) AS label,
           max(CASE WHEN c.col = 3 THEN c.value END) AS needs,
           CAST(SUM(CASE WHEN col BETWEEN 6 AND 17 AND NULLIF((CASE WHEN regexp_full_match(trim(value), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(value) AS DOUBLE) END), 0) IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS cells
    FROM sheet_cells c
    WHERE c.workbook IN (SELECT workbook FROM submissions WHERE job IN ('annual_plan')) AND starts_with(c.sheet, 'Import-File_XLR-') AND c.row >= 2
    GROUP BY c.workbook, c.sheet, c.row)
  WHERE (needs IS NOT NULL AND needs <> '') AND NOT COALESCE(lower(label) IN ('volume', 'fap1', 'lpa', 'discount1eur', 'discount4eur', 'discount3eur', '14_3termofpayment', 'discount5eur', '107_tabdfoffinvtas', '17_1onelistfee', 'discount2fix', 'mb', 'displaycosts', 'ecotax'), false)
)
SELECT * FROM ap UNION ALL SELECT * FROM sga UNION ALL SELECT * FROM aop
