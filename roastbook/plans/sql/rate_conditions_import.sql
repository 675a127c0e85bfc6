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
  WHERE a.job = 'rate_conditions'
    AND a.workbook = (SELECT max(b.workbook) FROM acc b WHERE b.job = a.job AND b.plan_version = a.plan_version)
),
rc AS (SELECT * FROM sheet_cells WHERE workbook IN (SELECT workbook FROM runs)),
prow AS (
  SELECT workbook, sheet, row,
    max(CASE WHEN col = 2 THEN value END) AS condition_level,
    max(CASE WHEN col = 2 THEN value END) AS _needs
  FROM (SELECT * FROM rc WHERE sheet = 'GOS national')
  WHERE row >= 6 AND true
  GROUP BY workbook, sheet, row
  HAVING max(CASE WHEN col = 2 THEN value END) IS NOT NULL AND max(CASE WHEN col = 2 THEN value END) <> ''
),
prices AS (
  SELECT r.plan_version, 'list_price' AS kind, CAST((r.v_from // 100) * 100 + (c.col - 2) AS INTEGER) AS period,
         CAST(NULL AS VARCHAR) AS customer, w.condition_level, NULLIF((CASE WHEN regexp_full_match(trim(c.value), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(c.value) AS DOUBLE) END), 0) AS rate
  FROM prow w JOIN runs r ON w.workbook = r.workbook
  JOIN rc c ON c.workbook = w.workbook AND c.sheet = w.sheet AND c.row = w.row
  WHERE (c.col - 2) BETWEEN r.v_from % 100 AND r.v_to % 100 AND NULLIF((CASE WHEN regexp_full_match(trim(c.value), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(c.value) AS DOUBLE) END), 0) IS NOT NULL
),
cond AS (SELECT * FROM rc WHERE sheet IN ('Std PPP per customer', 'TPR-% promo-share', 'TPR-on invoice',
                                         'TPR-off invoice', 'Bonus-% from NIS', 'Cash disc-% from NIS')),
row_keys AS (SELECT workbook, sheet, row, value AS condition_level FROM cond
             WHERE row >= 6 AND col = 2 AND (value IS NOT NULL AND value <> '')),
col_keys AS (
  SELECT workbook, sheet, col, customer, (CASE WHEN regexp_full_match(trim(period_text), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(period_text) AS INTEGER) END) AS period FROM (
    SELECT workbook, sheet, col, max(CASE WHEN row = 2 THEN value END) AS customer,
           max(CASE WHEN row = 4 THEN value END) AS period_text
    FROM cond WHERE row IN (2, 4) AND col >= 3 GROUP BY workbook, sheet, col)
  WHERE (customer IS NOT NULL AND customer <> '') AND (CASE WHEN regexp_full_match(trim(period_text), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(period_text) AS INTEGER) END) IS NOT NULL
),
conditions AS (
  SELECT r.plan_version,
         CASE b.sheet WHEN 'Std PPP per customer' THEN 'ppp' WHEN 'TPR-% promo-share' THEN 'promo_share'
              WHEN 'TPR-on invoice' THEN 'tpr_on' WHEN 'TPR-off invoice' THEN 'tpr_off'
              WHEN 'Bonus-% from NIS' THEN 'bonus' WHEN 'Cash disc-% from NIS' THEN 'cash_discount' END AS kind,
         k.period, k.customer, rk.condition_level, NULLIF((CASE WHEN regexp_full_match(trim(b.value), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(b.value) AS DOUBLE) END), 0) AS rate
  FROM cond b
  JOIN row_keys rk ON rk.workbook = b.workbook AND rk.sheet = b.sheet AND rk.row = b.row
  JOIN col_keys k ON k.workbook = b.workbook AND k.sheet = b.sheet AND k.col = b.col
  JOIN runs r ON r.workbook = b.workbook
  WHERE b.row >= 6 AND b.col >= 3 AND NULLIF((CASE WHEN regexp_full_match(trim(b.value), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(b.value) AS DOUBLE) END), 0) IS NOT NULL
)
SELECT * FROM prices UNION ALL SELECT * FROM conditions
