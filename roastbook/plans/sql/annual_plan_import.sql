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
runs AS (SELECT * FROM acc WHERE job = 'annual_plan'),
pc AS (SELECT * FROM sheet_cells WHERE starts_with(sheet, 'Import-File_XLR-') AND workbook IN (SELECT workbook FROM runs)),
keys AS (
  SELECT workbook, sheet, row,
    max(CASE WHEN col = 3 THEN value END) AS measure,
    max(CASE WHEN col = 4 THEN value END) AS sku,
    max(CASE WHEN col = 5 THEN value END) AS customer,
    max(CASE WHEN col = 3 THEN value END) AS _needs
  FROM pc
  WHERE row >= 2 AND true
  GROUP BY workbook, sheet, row
  HAVING max(CASE WHEN col = 3 THEN value END) IS NOT NULL AND max(CASE WHEN col = 3 THEN value END) <> ''
),
heads AS (SELECT workbook, sheet, col, TRY_CAST(substring(value, 1, 4) || right(value, 2) AS INTEGER) AS period
          FROM pc WHERE row = 1 AND col BETWEEN 6 AND 17),
stage AS (
  SELECT v.workbook, v.sheet, v.row, v.col, r.plan_version, r.country, h.period, k.measure, k.sku, k.customer,
         NULLIF((CASE WHEN regexp_full_match(trim(v.value), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(v.value) AS DOUBLE) END), 0) AS amount
  FROM pc v
  JOIN keys k ON k.workbook = v.workbook AND k.sheet = v.sheet AND k.row = v.row
  LEFT JOIN heads h ON h.workbook = v.workbook AND h.sheet = v.sheet AND h.col = v.col
  JOIN runs r ON r.workbook = v.workbook
  WHERE v.row >= 2 AND v.col BETWEEN 6 AND 17 AND NULLIF((CASE WHEN regexp_full_match(trim(v.value), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(v.value) AS DOUBLE) END), 0) IS NOT NULL
)
SELECT plan_version, country, period, 'GP AOP17' AS source_type, true AS forecast, sku, customer,
       'NonPromo' AS promo, '' AS invoice_channel,
       COALESCE(SUM(CASE WHEN lower(measure) = 'volume' THEN amount END), 0) AS volume, COALESCE(SUM(CASE WHEN lower(measure) = 'fap1' THEN amount END), 0) AS fap1, -COALESCE(SUM(CASE WHEN lower(measure) = '14_3termofpayment' THEN amount END), 0) AS term_of_payment,
       -COALESCE(SUM(CASE WHEN lower(measure) = 'lpa' THEN amount END), 0) AS lpa, -COALESCE(SUM(CASE WHEN lower(measure) = 'discount1eur' THEN amount END), 0) AS discount1_eur, -COALESCE(SUM(CASE WHEN lower(measure) = 'discount4eur' THEN amount END), 0) AS discount4_eur,
       -COALESCE(SUM(CASE WHEN lower(measure) = 'discount3eur' THEN amount END), 0) AS discount3_eur, -COALESCE(SUM(CASE WHEN lower(measure) = '107_tabdfoffinvtas' THEN amount END), 0) AS ta_bdf_off_inv_tas,
       -COALESCE(SUM(CASE WHEN lower(measure) = '17_1onelistfee' THEN amount END), 0) AS list_fee, COALESCE(SUM(CASE WHEN lower(measure) = 'discount5eur' THEN amount END), 0) AS discount5_eur,
       -COALESCE(SUM(CASE WHEN lower(measure) = 'discount2fix' THEN amount END), 0) AS discount2_fix, COALESCE(SUM(CASE WHEN lower(measure) = 'displaycosts' THEN amount END), 0) - COALESCE(SUM(CASE WHEN lower(measure) = 'mb' THEN amount END), 0) AS mb,
       -COALESCE(SUM(CASE WHEN lower(measure) = 'displaycosts' THEN amount END), 0) AS display_costs, -COALESCE(SUM(CASE WHEN lower(measure) = 'ecotax' THEN amount END), 0) AS ecotax
FROM stage
WHERE lower(measure) IN ('volume', 'fap1', 'lpa', 'discount1eur', 'discount4eur', 'discount3eur', '14_3termofpayment',
                         'discount5eur', '107_tabdfoffinvtas', '17_1onelistfee', 'discount2fix', 'mb', 'displaycosts',
                         'ecotax')
GROUP BY plan_version, country, period, sku, customer
