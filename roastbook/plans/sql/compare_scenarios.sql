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
run AS (SELECT * FROM acc WHERE job = 'actuals' ORDER BY workbook DESC LIMIT 1),
booked AS (SELECT DISTINCT plan_version FROM plan_facts WHERE country = (SELECT country FROM run)),
cand AS (SELECT * FROM plan_versions WHERE plan_version IN (SELECT plan_version FROM booked)),
roles AS (
  SELECT 'plan' AS role, (SELECT plan_version FROM run) AS plan_version
  UNION ALL
  SELECT 'ref1', COALESCE(
    (SELECT plan_version FROM cand
     WHERE kind = 'BUDGET' AND from_period // 100 = (SELECT v_from // 100 FROM run)
     ORDER BY plan_version DESC LIMIT 1), (SELECT plan_version FROM run))
  UNION ALL
  SELECT 'ref2', COALESCE(
    (SELECT plan_version FROM cand
     WHERE kind = 'FORECAST' AND from_period < (SELECT v_from FROM run)
     ORDER BY from_period DESC, plan_version DESC LIMIT 1), (SELECT plan_version FROM run))
  UNION ALL
  SELECT 'ref3', COALESCE(
    (SELECT plan_version FROM cand WHERE kind = 'ACTUALS' ORDER BY plan_version DESC LIMIT 1),
    (SELECT plan_version FROM run))
),
m1 AS (
  SELECT f.*,
    COALESCE(fap1, 0) + COALESCE(gos_fap1, 0) + COALESCE(sales_returns_on_inv, 0) + COALESCE(sales_returns_off_inv_tas, 0) + COALESCE(sales_returns_off_inv_fin, 0) AS x_gos,
    COALESCE(tpr_on_inv, 0) + COALESCE(ta_efficiency_on_inv, 0) + COALESCE(ta_bmc_on_inv, 0) + COALESCE(ta_bdf_on_inv, 0) + COALESCE(cp_incentives_on_inv, 0) + COALESCE(discount1_perc, 0) + COALESCE(discount1_eur, 0) + COALESCE(discount1_fix, 0) AS x_oninv,
    COALESCE(ppr_off_inv_fin, 0) + COALESCE(ppr_off_inv_tas, 0) + COALESCE(discount2_eur, 0) + COALESCE(tpr_off_inv_fin, 0) + COALESCE(tpr_off_inv_tas, 0) + COALESCE(discount4_perc_fap1, 0) + COALESCE(discount4_perc_nis, 0) + COALESCE(discount4_eur, 0) + COALESCE(discount4_fix, 0) + COALESCE(discount2_perc_fap1, 0) + COALESCE(discount2_perc_nis, 0) + COALESCE(discount2_fix, 0) + COALESCE(discount5_perc_fap1, 0) + COALESCE(discount5_perc_nis, 0) + COALESCE(discount5_eur, 0) + COALESCE(discount5_fix, 0) + COALESCE(cp_incentives_off_inv_fin, 0) + COALESCE(cp_incentives_off_inv_tas, 0) + COALESCE(ta_efficiency_off_inv_fin, 0) + COALESCE(ta_efficiency_off_inv_tas, 0) + COALESCE(ta_bdf_off_inv_fin, 0) + COALESCE(ta_bdf_off_inv_tas, 0) + COALESCE(ta_bmc_off_inv_fin, 0) + COALESCE(ta_bmc_off_inv_tas, 0) + COALESCE(discount3_perc_fap1, 0) + COALESCE(discount3_perc_nis, 0) + COALESCE(discount3_eur, 0) + COALESCE(discount3_fix, 0) AS x_off,
    COALESCE(greendot, 0) + COALESCE(eco_tax_levy, 0) + COALESCE(ecotax, 0) + COALESCE(mb, 0) + COALESCE(cost_of_sales, 0) + COALESCE(mb_adjustments, 0) + COALESCE(extra_costs, 0) + COALESCE(display_costs, 0) AS x_cogs,
    COALESCE(brewer_support, 0) + COALESCE(promotion_other, 0) + COALESCE(adv_working_media, 0) + COALESCE(adv_non_working_media, 0) AS x_ap,
    COALESCE(shipping, 0) + COALESCE(warehouse, 0) AS x_wd,
    COALESCE(selling_field, 0) + COALESCE(selling_office, 0) + COALESCE(marketing, 0) + COALESCE(r_and_d, 0) + COALESCE(central_design, 0) + COALESCE(finance, 0) + COALESCE(strategy, 0) + COALESCE(hr, 0) + COALESCE(communication, 0) + COALESCE(it, 0) + COALESCE(legal, 0) + COALESCE(general_management, 0) + COALESCE(operations, 0) AS x_osa
  FROM (SELECT * FROM plan_facts WHERE country = (SELECT country FROM run)) f
),
m2 AS (SELECT *, x_gos + COALESCE(lpa, 0) + COALESCE(ppr_on_inv, 0) + x_oninv AS x_nis FROM m1),
m3 AS (SELECT *, (x_nis - x_gos) + COALESCE(term_of_payment, 0) + COALESCE(royalty_income, 0) + x_off AS x_ts FROM m2),
m4 AS (SELECT *, x_gos + x_ts AS x_nos FROM m3),
m5 AS (SELECT *, x_nos + COALESCE(excise_tax, 0) + COALESCE(coffee_tax, 0) + x_cogs AS x_gp FROM m4),
m AS (SELECT *, x_gp + x_ap + x_wd + x_osa AS x_ebit FROM m5),
per_role AS (
  SELECT r.role, s.profit_center, m.x_ebit
  FROM m JOIN roles r ON m.plan_version = r.plan_version
  LEFT JOIN sku_master s ON m.sku = s.sku
),
wide AS (
  SELECT profit_center,
    COALESCE(SUM(CASE WHEN role = 'plan' THEN x_ebit END), 0) AS plan_ebit,
    COALESCE(SUM(CASE WHEN role = 'ref1' THEN x_ebit END), 0) AS ref1_ebit,
    COALESCE(SUM(CASE WHEN role = 'ref2' THEN x_ebit END), 0) AS ref2_ebit,
    COALESCE(SUM(CASE WHEN role = 'ref3' THEN x_ebit END), 0) AS ref3_ebit
  FROM per_role GROUP BY profit_center
)
SELECT profit_center, plan_ebit, ref1_ebit, ref2_ebit, ref3_ebit,
       plan_ebit - ref1_ebit AS var1, plan_ebit - ref2_ebit AS var2, plan_ebit - ref3_ebit AS var3
FROM wide
