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
runs AS (
  SELECT * FROM acc a
  WHERE a.job = 'cost_input'
    AND a.workbook = (SELECT max(b.workbook) FROM acc b WHERE b.job = a.job AND b.plan_version = a.plan_version)
),
cc AS (SELECT * FROM sheet_cells WHERE workbook IN (SELECT workbook FROM runs)
       AND sheet IN ('EcoTax € kg', 'MB € kg ex display-costs', 'Display € kg', 'cost ADJ € kg', 'cost ADJ abs')),
rws AS (
  SELECT workbook, sheet, row,
    max(CASE WHEN col = 1 THEN value END) AS sku,
    max(CASE WHEN col = 1 THEN value END) AS _needs
  FROM cc
  WHERE row >= 3 AND true
  GROUP BY workbook, sheet, row
  HAVING max(CASE WHEN col = 1 THEN value END) IS NOT NULL AND max(CASE WHEN col = 1 THEN value END) <> ''
),
absc AS (SELECT workbook, max(value) AS customer FROM cc WHERE sheet = 'cost ADJ abs' AND row = 1 AND col = 2 GROUP BY workbook)
SELECT r.plan_version,
       CAST((r.v_from // 100) * 100 + (c.col - CASE WHEN w.sheet = 'cost ADJ abs' THEN 3 ELSE 5 END) AS INTEGER) AS period,
       w.sku, w.sheet AS line_type,
       CASE WHEN w.sheet = 'cost ADJ abs' THEN a.customer END AS customer,
       NULLIF((CASE WHEN regexp_full_match(trim(c.value), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(c.value) AS DOUBLE) END), 0) AS amount
FROM rws w
JOIN runs r ON w.workbook = r.workbook
JOIN cc c ON c.workbook = w.workbook AND c.sheet = w.sheet AND c.row = w.row
LEFT JOIN absc a ON a.workbook = w.workbook
WHERE (c.col - CASE WHEN w.sheet = 'cost ADJ abs' THEN 3 ELSE 5 END) BETWEEN r.v_from % 100 AND 12
  AND NULLIF((CASE WHEN regexp_full_match(trim(c.value), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(c.value) AS DOUBLE) END), 0) IS NOT NULL
