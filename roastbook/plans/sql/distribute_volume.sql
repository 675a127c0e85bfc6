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
  WHERE a.job = 'sales_volume'
    AND a.workbook = (SELECT max(b.workbook) FROM acc b WHERE b.job = a.job AND b.plan_version = a.plan_version)
),
planning AS (SELECT DISTINCT plan_version, v_from FROM runs),
hruns AS (
  SELECT plan_version AS target_version, plan_version AS source_version, v_from - 100 AS p1,
         CASE WHEN v_from % 100 = 1 THEN v_from - 89 ELSE v_from - 1 END AS p2
  FROM planning
),
refvol AS (
  SELECT target_version AS plan_version, sku, customer, volume FROM (
    SELECT r.target_version, f.sku, f.customer, f.period, SUM(COALESCE(f.volume, 0)) AS volume
    FROM plan_facts f JOIN hruns r ON f.plan_version = r.source_version
    WHERE f.forecast = false AND f.period BETWEEN r.p1 AND r.p2
      AND f.sku IN (SELECT sku FROM sku_master WHERE COALESCE(active, false))
    GROUP BY r.target_version, f.sku, f.customer, f.period)
  WHERE volume > 0
),
peralt AS (
  SELECT r.plan_version, r.customer, COALESCE(s.sales_planning, 'NA') AS category, s.alternative_sku,
         SUM(r.volume) AS volume
  FROM refvol r JOIN sku_master s ON r.sku = s.sku
  GROUP BY r.plan_version, r.customer, COALESCE(s.sales_planning, 'NA'), s.alternative_sku
),
keys AS (
  SELECT a.*, t.total, CASE WHEN t.total <> 0 THEN a.volume / t.total ELSE 0 END AS share
  FROM peralt a JOIN (
    SELECT plan_version, customer, category, SUM(volume) AS total FROM peralt GROUP BY plan_version, customer, category
  ) t ON t.plan_version = a.plan_version AND t.customer IS NOT DISTINCT FROM a.customer AND t.category = a.category
),
svrows AS (
  SELECT workbook, sheet, row, max(CASE WHEN col = 5 THEN value END) AS planning_customer,
         max(CASE WHEN col = 7 THEN value END) AS planning_category
  FROM sheet_cells WHERE sheet = 'Sales' AND row >= 4 AND workbook IN (SELECT workbook FROM runs)
  GROUP BY workbook, sheet, row
  HAVING max(CASE WHEN col = 5 THEN value END) IS NOT NULL AND max(CASE WHEN col = 5 THEN value END) <> ''
),
sales AS (
  SELECT r.plan_version, w.planning_customer, w.planning_category,
         CAST((r.v_from // 100) * 100 + (c.col - 7) AS INTEGER) AS period, NULLIF((CASE WHEN regexp_full_match(trim(c.value), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(c.value) AS DOUBLE) END), 0) * 1000.0 AS volume
  FROM svrows w JOIN runs r ON w.workbook = r.workbook
  JOIN sheet_cells c ON c.workbook = w.workbook AND c.sheet = w.sheet AND c.row = w.row
  WHERE c.col - 7 BETWEEN r.v_from % 100 AND 12 AND NULLIF((CASE WHEN regexp_full_match(trim(c.value), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(c.value) AS DOUBLE) END), 0) IS NOT NULL
),
months AS (SELECT p.plan_version, CAST((p.v_from // 100) * 100 + m.range AS INTEGER) AS period
           FROM planning p JOIN range(1, 13) m ON m.range BETWEEN p.v_from % 100 AND 12),
splits AS (
  SELECT k.plan_version, k.customer, a.sku, a.alternative_sku, k.category, mo.period, k.share AS split
  FROM keys k
  JOIN (SELECT sku, alternative_sku, COALESCE(sales_planning, 'NA') AS category FROM sku_master
        WHERE COALESCE(active, false)) a ON a.category = k.category AND a.alternative_sku = k.alternative_sku
  JOIN months mo ON mo.plan_version = k.plan_version
  WHERE k.share <> 0
    AND k.customer IN (SELECT customer FROM customer_master WHERE planning_customer IS NOT NULL)
)
SELECT s.plan_version, s.planning_customer AS customer, p.sku, s.period, s.volume * p.split AS volume
FROM sales s JOIN splits p ON p.plan_version = s.plan_version AND p.customer = s.planning_customer
  AND p.category = s.planning_category AND p.period = s.period
