WITH
pv AS (
  SELECT plan_version, from_period AS v_from, to_period AS v_to,
         COALESCE(lower(trim(locked)) = 'y', false) AS is_locked, kind AS v_kind
  FROM plan_versions
),
checked AS (
  SELECT s.workbook, s.job, s.plan_version, s.country, s.from_period, s.to_period, s.mode,
         pv.v_from, pv.v_to, pv.is_locked, pv.v_kind,
         CASE
           WHEN s.plan_version IS NULL OR trim(s.plan_version) = '' THEN 'blank version'
           WHEN pv.v_from IS NULL THEN 'unknown version'
           WHEN pv.is_locked THEN 'locked'
           WHEN s.job = 'sales_volume'
                AND NOT COALESCE(trim(h.value) = CAST(pv.v_from AS VARCHAR), false) THEN 'wrong first period'
           WHEN pv.v_kind = 'ACTUALS' AND s.job = 'ap_actuals_forecast'
                AND NOT COALESCE(s.mode = 'Actuals', false) THEN 'forecast to actuals'
         END AS reason
  FROM submissions s
  LEFT JOIN pv ON s.plan_version = pv.plan_version
  LEFT JOIN sheet_cells h
    ON h.workbook = s.workbook AND h.sheet = 'Sales' AND h.row = 2 AND h.col = pv.v_from % 100 + 7
),
acc AS (SELECT * FROM checked WHERE reason IS NULL),
runs AS (SELECT * FROM acc WHERE job = 'logistics_budget'),
lc AS (SELECT * FROM sheet_cells WHERE sheet IN ('Distribution costs per kg', 'Warehousing costs per kg')
       AND workbook IN (SELECT workbook FROM runs)),
rws0 AS (
  SELECT workbook, sheet, row,
    max(CASE WHEN col = 1 THEN value END) AS sku,
    max(CASE WHEN col = 1 THEN value END) AS _needs
  FROM lc
  WHERE row >= 3 AND true
  GROUP BY workbook, sheet, row
  HAVING max(CASE WHEN col = 1 THEN value END) IS NOT NULL AND max(CASE WHEN col = 1 THEN value END) <> ''
),
stops AS (SELECT workbook, sheet, min(row) AS stop FROM rws0 WHERE starts_with(sku, 'Total') GROUP BY workbook, sheet),
rws AS (SELECT w.* FROM rws0 w LEFT JOIN stops s ON s.workbook = w.workbook AND s.sheet = w.sheet
        WHERE s.stop IS NULL OR w.row < s.stop),
cust AS (SELECT workbook, sheet, max(value) AS customer FROM lc WHERE row = 1 AND col = 2 GROUP BY workbook, sheet)
SELECT r.plan_version, r.country, CAST((r.from_period // 100) * 100 + (c.col - 3) AS INTEGER) AS period,
       'WD AOP17' AS source_type, true AS forecast, w.sku, cu.customer, 'NonPromo' AS promo,
       CASE w.sheet WHEN 'Distribution costs per kg' THEN 'shipping' ELSE 'warehouse' END AS measure,
       -NULLIF((CASE WHEN regexp_full_match(trim(c.value), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(c.value) AS DOUBLE) END), 0) AS amount
FROM rws w JOIN runs r ON w.workbook = r.workbook
LEFT JOIN cust cu ON cu.workbook = w.workbook AND cu.sheet = w.sheet
JOIN lc c ON c.workbook = w.workbook AND c.sheet = w.sheet AND c.row = w.row
WHERE (c.col - 3) BETWEEN r.from_period % 100 AND r.to_period % 100 AND NULLIF((CASE WHEN regexp_full_match(trim(c.value), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(c.value) AS DOUBLE) END), 0) IS NOT NULL
