WITH
dm AS (
  SELECT d.deal_key, d.plan_version, d.kind, d.customer, d.deal_id, d.amount / d.divisor AS instalment,
         CAST(strftime(g.generate_series, '%Y%m') AS INTEGER) AS period
  FROM lump_deals d JOIN plan_versions v ON v.plan_version = d.plan_version,
  generate_series(make_date(greatest(d.from_period, v.from_period) // 100, greatest(d.from_period, v.from_period) % 100, 1),
                  make_date(d.to_period // 100, d.to_period % 100, 1), INTERVAL 1 MONTH) g
  WHERE d.divisor <> 0
),
lv AS (SELECT DISTINCT deal_key, condition_level FROM deal_marks),
m1 AS (
  SELECT f.*,
    COALESCE(fap1, 0) + COALESCE(gos_fap1, 0) + COALESCE(sales_returns_on_inv, 0) + COALESCE(sales_returns_off_inv_tas, 0) + COALESCE(sales_returns_off_inv_fin, 0) AS x_gos,
    COALESCE(tpr_on_inv, 0) + COALESCE(ta_efficiency_on_inv, 0) + COALESCE(ta_bmc_on_inv, 0) + COALESCE(ta_bdf_on_inv, 0) + COALESCE(cp_incentives_on_inv, 0) + COALESCE(discount1_perc, 0) + COALESCE(discount1_eur, 0) + COALESCE(discount1_fix, 0) AS x_oninv,
    COALESCE(ppr_off_inv_fin, 0) + COALESCE(ppr_off_inv_tas, 0) + COALESCE(discount2_eur, 0) + COALESCE(tpr_off_inv_fin, 0) + COALESCE(tpr_off_inv_tas, 0) + COALESCE(discount4_perc_fap1, 0) + COALESCE(discount4_perc_nis, 0) + COALESCE(discount4_eur, 0) + COALESCE(discount4_fix, 0) + COALESCE(discount2_perc_fap1, 0) + COALESCE(discount2_perc_nis, 0) + COALESCE(discount2_fix, 0) + COALESCE(discount5_perc_fap1, 0) + COALESCE(discount5_perc_nis, 0) + COALESCE(discount5_eur, 0) + COALESCE(discount5_fix, 0) + COALESCE(cp_incentives_off_inv_fin, 0) + COALESCE(cp_incentives_off_inv_tas, 0) + COALESCE(ta_efficiency_off_inv_fin, 0) + COALESCE(ta_efficiency_off_inv_tas, 0) + COALESCE(ta_bdf_off_inv_fin, 0) + COALESCE(ta_bdf_off_inv_tas, 0) + COALESCE(ta_bmc_off_inv_fin, 0) + COALESCE(ta_bmc_off_inv_tas, 0) + COALESCE(discount3_perc_fap1, 0) + COALESCE(discount3_perc_nis, 0) + COALESCE(discount3_eur, 0) + COALESCE(discount3_fix, 0) AS x_off,
    COALESCE(greendot, 0) + COALESCE(eco_tax_levy, 0) + COALESCE(ecotax, 0) + COALESCE(mb, 0) + COALESCE(cost_of_sales, 0) + COALESCE(mb_adjustments, 0) + COALESCE(extra_costs, 0) + COALESCE(display_costs, 0) AS x_cogs,
    COALESCE(brewer_support, 0) + COALESCE(promotion_other, 0) + COALESCE(adv_working_media, 0) + COALESCE(adv_non_working_media, 0) AS x_ap,
    COALESCE(shipping, 0) + COALESCE(warehouse, 0) AS x_wd,
    COALESCE(selling_field, 0) + COALESCE(selling_office, 0) + COALESCE(marketing, 0) + COALESCE(r_and_d, 0) + COALESCE(central_design, 0) + COALESCE(finance, 0) + COALESCE(strategy, 0) + COALESCE(hr, 0) + COALESCE(communication, 0) + COALESCE(it, 0) + COALESCE(legal, 0) + COALESCE(general_management, 0) + COALESCE(operations, 0) AS x_osa
  FROM plan_facts f
),
m2 AS (SELECT *, x_gos + COALESCE(lpa, 0) + COALESCE(ppr_on_inv, 0) + x_oninv AS x_nis FROM m1),
m3 AS (SELECT *, (x_nis - x_gos) + COALESCE(term_of_payment, 0) + COALESCE(royalty_income, 0) + x_off AS x_ts FROM m2),
m4 AS (SELECT *, x_gos + x_ts AS x_nos FROM m3),
m5 AS (SELECT *, x_nos + COALESCE(excise_tax, 0) + COALESCE(coffee_tax, 0) + x_cogs AS x_gp FROM m4),
m AS (SELECT *, x_gp + x_ap + x_wd + x_osa AS x_ebit FROM m5),
base0 AS (
  SELECT s.deal_key, s.period, m.sku, m.promo, SUM(m.x_nis) AS nis
  FROM (SELECT DISTINCT dm.deal_key, dm.plan_version, dm.customer, dm.period, lv.condition_level
        FROM dm JOIN lv ON lv.deal_key = dm.deal_key) s
  JOIN m ON m.plan_version = s.plan_version AND m.customer = s.customer AND m.period = s.period
  JOIN sku_master k ON k.sku = m.sku AND k.condition_level = s.condition_level
  GROUP BY s.deal_key, s.period, m.sku, m.promo
),
base AS (
  SELECT b.*, t.month_total FROM base0 b
  JOIN (SELECT deal_key, period, SUM(nis) AS month_total FROM base0 GROUP BY deal_key, period) t
    ON t.deal_key = b.deal_key AND t.period = b.period
),
alloc AS (
  SELECT d.deal_key, d.plan_version, b.period, 'FD' || d.kind || right(d.deal_id, 7) AS source_type, true AS forecast,
         b.sku, d.customer, b.promo,
         CASE d.kind WHEN 'Fol' THEN 'discount3_eur' WHEN 'LF' THEN 'ta_bdf_off_inv_tas' WHEN 'TPR' THEN 'discount4_fix' END AS measure,
         CASE WHEN b.month_total <> 0 THEN -(b.nis / b.month_total) * d.instalment ELSE 0 END AS amount
  FROM base b JOIN dm d ON d.deal_key = b.deal_key AND d.period = b.period
),
centres AS (
  SELECT deal_key, COUNT(*) AS n, max(profit_center) AS pc FROM (
    SELECT DISTINCT lv.deal_key, k.profit_center FROM lv JOIN sku_master k ON k.condition_level = lv.condition_level)
  GROUP BY deal_key
),
psku AS (SELECT profit_center, min(sku) AS sku FROM sku_master
         WHERE starts_with(description, 'Planning SKU') AND profit_center IS NOT NULL GROUP BY profit_center),
fallback AS (
  SELECT d.deal_key, COALESCE(p.sku, '9000000') AS fallback_sku
  FROM lump_deals d LEFT JOIN centres c ON c.deal_key = d.deal_key
  LEFT JOIN psku p ON c.n = 1 AND p.profit_center = c.pc
),
resid AS (
  SELECT d.deal_key, d.plan_version, d.period, 'FD' || d.kind || right(d.deal_id, 7) AS source_type, true AS forecast,
         COALESCE(f.fallback_sku, '9000000') AS sku, d.customer, 'NonPromo' AS promo,
         CASE d.kind WHEN 'Fol' THEN 'discount3_eur' WHEN 'LF' THEN 'ta_bdf_off_inv_tas' WHEN 'TPR' THEN 'discount4_fix' END AS measure,
         -d.instalment - COALESCE(a.s, 0) AS amount
  FROM dm d
  LEFT JOIN (SELECT deal_key, period, SUM(amount) AS s FROM alloc GROUP BY deal_key, period) a
    ON a.deal_key = d.deal_key AND a.period = d.period
  LEFT JOIN fallback f ON f.deal_key = d.deal_key
  WHERE round_even(round_even(-d.instalment, 9), 2) <> round_even(round_even(COALESCE(a.s, 0), 9), 2)
)
SELECT plan_version, period, source_type, forecast, sku, customer, promo, measure, amount FROM alloc
