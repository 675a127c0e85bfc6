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
  WHERE a.job = 'volume_split'
    AND a.workbook = (SELECT max(b.workbook) FROM acc b WHERE b.job = a.job AND b.plan_version = a.plan_version)
),
sc AS (SELECT * FROM sheet_cells WHERE starts_with(sheet, 'C_') AND workbook IN (SELECT workbook FROM runs)),
rws AS (
  SELECT workbook, sheet, row,
    max(CASE WHEN col = 1 THEN value END) AS alternative_sku,
    max(CASE WHEN col = 2 THEN value END) AS label,
    max(CASE WHEN col = 3 THEN value END) AS _needs
  FROM sc
  WHERE row >= 3 AND true
  GROUP BY workbook, sheet, row
  HAVING max(CASE WHEN col = 3 THEN value END) IS NOT NULL AND max(CASE WHEN col = 3 THEN value END) <> ''
),
cust AS (SELECT workbook, sheet, trim(max(value)) AS customer FROM sc WHERE row = 1 AND col = 1 GROUP BY workbook, sheet),
months AS (SELECT range AS m FROM range(1, 13)),
grid AS (
  SELECT r.plan_version, r.country, r.v_from, w.workbook, w.sheet, w.row, w.alternative_sku, w.label, cu.customer, mo.m
  FROM rws w JOIN runs r ON w.workbook = r.workbook
  LEFT JOIN cust cu ON cu.workbook = w.workbook AND cu.sheet = w.sheet
  JOIN months mo ON mo.m BETWEEN r.v_from % 100 AND 12
  WHERE contains(w.label, ' |')
),
vals AS (
  SELECT g.*, s.value AS split_cell, v.value AS volume_cell
  FROM grid g
  LEFT JOIN sc s ON s.workbook = g.workbook AND s.sheet = g.sheet AND s.row = g.row AND s.col = g.m + 4
  LEFT JOIN sc v ON v.workbook = g.workbook AND v.sheet = g.sheet AND v.row = g.row AND v.col = g.m + 18
)
SELECT plan_version, CAST((v_from // 100) * 100 + m AS INTEGER) AS period, split_part(label, ' |', 1) AS sku,
       customer, alternative_sku, NULLIF((CASE WHEN regexp_full_match(trim(split_cell), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(split_cell) AS DOUBLE) END), 0) AS split
FROM vals WHERE NULLIF((CASE WHEN regexp_full_match(trim(split_cell), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(split_cell) AS DOUBLE) END), 0) IS NOT NULL
