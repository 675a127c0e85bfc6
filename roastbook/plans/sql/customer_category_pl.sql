WITH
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
m AS (SELECT *, x_gp + x_ap + x_wd + x_osa AS x_ebit FROM m5)
SELECT m.plan_version, m.country, m.period, c.condition_customer, s.profit_center, s.brand, s.prdha2,
       s.alternative_hierarchy, s.sales_planning,
       SUM(COALESCE(m.volume, 0)) AS volume, SUM(x_gos) AS gos, SUM(x_nis) AS nis, SUM(x_nos) AS nos,
       SUM(x_gp) AS gp, SUM(x_ebit) AS ebit
FROM m
LEFT JOIN sku_master s ON m.sku = s.sku
LEFT JOIN customer_master c ON m.customer = c.customer
GROUP BY m.plan_version, m.country, m.period, c.condition_customer, s.profit_center, s.brand, s.prdha2,
         s.alternative_hierarchy, s.sales_planning
