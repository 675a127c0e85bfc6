WITH unlocked AS (SELECT plan_version FROM plan_versions WHERE NOT COALESCE(lower(trim(locked)) = 'y', false)),
price AS (
  SELECT plan_version, period, condition_level, CASE WHEN COUNT(*) = 1 THEN max(price_per_piece) ELSE 0 END AS price
  FROM price_lists GROUP BY plan_version, period, condition_level
),
terms AS (
  SELECT plan_version, period, customer, condition_level, kind,
         CASE WHEN COUNT(*) = 1 THEN max(rate) ELSE 0 END AS rate
  FROM trade_terms GROUP BY plan_version, period, customer, condition_level, kind
),
t AS (
  SELECT plan_version, period, customer, condition_level,
    max(CASE WHEN kind = 'ppp' THEN rate END) AS ppp, max(CASE WHEN kind = 'promo_share' THEN rate END) AS promo_share,
    max(CASE WHEN kind = 'tpr_on' THEN rate END) AS tpr_on, max(CASE WHEN kind = 'tpr_off' THEN rate END) AS tpr_off,
    max(CASE WHEN kind = 'bonus' THEN rate END) AS bonus, max(CASE WHEN kind = 'cash_discount' THEN rate END) AS cash_discount
  FROM terms GROUP BY plan_version, period, customer, condition_level
),
r AS (
  SELECT f.country, f.period, f.source_type, f.sku, f.customer, f.promo, f.invoice_channel,
         COALESCE(f.pieces, 0) AS pieces, COALESCE(p.price, 0) AS price, COALESCE(t.ppp, 0) AS ppp,
         COALESCE(t.promo_share, 0) AS promo_share, COALESCE(t.tpr_on, 0) AS tpr_on, COALESCE(t.tpr_off, 0) AS tpr_off,
         COALESCE(t.bonus, 0) AS bonus, COALESCE(t.cash_discount, 0) AS cash_discount
  FROM plan_facts f
  LEFT JOIN sku_master s ON f.sku = s.sku
  LEFT JOIN price p ON p.plan_version = f.plan_version AND p.period = f.period AND p.condition_level = s.condition_level
  LEFT JOIN t ON t.plan_version = f.plan_version AND t.period = f.period AND t.customer = f.customer
             AND t.condition_level = s.condition_level
  WHERE f.forecast AND f.plan_version IN (SELECT plan_version FROM unlocked)
),
w AS (
  SELECT *, pieces * price AS fap1, -pieces * ppp AS lpa, -pieces * promo_share * tpr_on AS discount1_eur,
         -pieces * promo_share * tpr_off AS discount4_eur
  FROM r
)
SELECT country, period, source_type, sku, customer, promo, invoice_channel, pieces, fap1, lpa, discount1_eur,
       discount4_eur, -(fap1 + lpa + discount1_eur) * cash_discount AS term_of_payment,
       -(fap1 + lpa + discount1_eur) * bonus AS discount2_perc_nis
FROM w
