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
run AS (SELECT * FROM acc WHERE job = 'actuals' ORDER BY workbook DESC LIMIT 1)
SELECT f.period, f.sku, f.customer, s.profit_center, c.condition_customer, COALESCE(f.volume, 0) AS volume
FROM plan_facts f
LEFT JOIN sku_master s ON f.sku = s.sku
LEFT JOIN customer_master c ON f.customer = c.customer
WHERE f.plan_version = (SELECT plan_version FROM run)
  AND f.country = (SELECT country FROM run)
  AND s.profit_center IN (
    SELECT profit_center FROM sku_master WHERE COALESCE(active, false) AND profit_center IS NOT NULL)
