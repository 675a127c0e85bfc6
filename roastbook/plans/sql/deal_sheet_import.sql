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
runs AS (SELECT * FROM acc WHERE job = 'lump_sum'),
dc AS (SELECT * FROM sheet_cells WHERE workbook IN (SELECT workbook FROM runs)
       AND sheet IN ('Folders-Ads_XL-Reporting', 'Listing fees_XL-Reporting', 'TPRs Lump sum_XL-Reporting')),
heads AS (
  SELECT workbook, sheet, col,
    max(CASE WHEN row = 2 THEN value END) AS r2, max(CASE WHEN row = 3 THEN value END) AS r3,
    max(CASE WHEN row = 5 THEN value END) AS r5, max(CASE WHEN row = 9 THEN value END) AS r9,
    max(CASE WHEN row = 10 THEN value END) AS r10, max(CASE WHEN row = 11 THEN value END) AS r11
  FROM dc WHERE col >= 3 AND row IN (2, 3, 5, 9, 10, 11) GROUP BY workbook, sheet, col
),
levels AS (SELECT workbook, sheet, row, trim(value) AS level FROM dc WHERE row >= 13 AND col = 2 AND (value IS NOT NULL AND value <> '')),
marks AS (
  SELECT m.workbook, m.sheet, m.col, list_sort(list_distinct(list(l.level))) AS levels
  FROM dc m JOIN levels l ON l.workbook = m.workbook AND l.sheet = m.sheet AND l.row = m.row
  WHERE m.row >= 13 AND m.col >= 3 AND upper(m.value) = 'X'
  GROUP BY m.workbook, m.sheet, m.col
)
SELECT r.plan_version, h.workbook || '|' || h.sheet || '|' || CAST(h.col AS VARCHAR) AS deal_key, h.r3 AS deal_id,
       CASE h.sheet WHEN 'Folders-Ads_XL-Reporting' THEN 'Fol' WHEN 'Listing fees_XL-Reporting' THEN 'LF' ELSE 'TPR' END AS kind,
       h.r2 AS customer, NULLIF((CASE WHEN regexp_full_match(trim(h.r5), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(h.r5) AS DOUBLE) END), 0) AS amount, (CASE WHEN regexp_full_match(trim(h.r9), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(h.r9) AS INTEGER) END) AS from_period, (CASE WHEN regexp_full_match(trim(h.r10), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(h.r10) AS INTEGER) END) AS to_period,
       (CASE WHEN regexp_full_match(trim(h.r11), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(h.r11) AS INTEGER) END) AS divisor, COALESCE(mk.levels, CAST([] AS VARCHAR[])) AS levels
FROM heads h
JOIN runs r ON r.workbook = h.workbook
LEFT JOIN marks mk ON mk.workbook = h.workbook AND mk.sheet = h.sheet AND mk.col = h.col
WHERE (h.r2 IS NOT NULL AND h.r2 <> '')
  AND NOT COALESCE(starts_with(trim(h.r2), '#') AND length(trim(h.r2)) > 1, false)
  AND NULLIF((CASE WHEN regexp_full_match(trim(h.r5), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(h.r5) AS DOUBLE) END), 0) IS NOT NULL
  AND (CASE WHEN regexp_full_match(trim(h.r10), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(h.r10) AS INTEGER) END) IS NOT NULL AND (CASE WHEN regexp_full_match(trim(h.r10), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(h.r10) AS INTEGER) END) >= r.v_from
