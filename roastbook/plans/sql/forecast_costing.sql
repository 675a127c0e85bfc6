WITH unlocked AS (SELECT plan_version FROM plan_versions WHERE NOT COALESCE(lower(trim(locked)) = 'y', false)),
vc AS (
  SELECT plan_version, COALESCE(max(country) FILTER (booked), max(country)) AS country FROM (
    SELECT plan_version, country, true AS booked FROM plan_facts
    UNION ALL SELECT plan_version, country, false FROM submissions)
  GROUP BY plan_version
),
runs AS (SELECT u.plan_version, vc.country FROM unlocked u JOIN vc ON vc.plan_version = u.plan_version),
rate1 AS (
  SELECT plan_version, period, sku, line_type, CASE WHEN COUNT(*) = 1 THEN max(amount) ELSE 0 END AS rate
  FROM cost_rates WHERE line_type <> 'cost ADJ abs' GROUP BY plan_version, period, sku, line_type
),
rates AS (
  SELECT plan_version, period, sku,
    max(CASE WHEN line_type = 'EcoTax € kg' THEN rate END) AS r_eco,
    max(CASE WHEN line_type = 'MB € kg ex display-costs' THEN rate END) AS r_mb,
    max(CASE WHEN line_type = 'Display € kg' THEN rate END) AS r_dc,
    max(CASE WHEN line_type = 'cost ADJ € kg' THEN rate END) AS r_adj
  FROM rate1 GROUP BY plan_version, period, sku
)
SELECT f.country, f.period, f.source_type, f.sku, f.customer, COALESCE(f.volume, 0) AS volume,
       -COALESCE(f.volume, 0) * COALESCE(r.r_eco, 0) AS ecotax, -COALESCE(f.volume, 0) * COALESCE(r.r_mb, 0) AS mb,
       -COALESCE(f.volume, 0) * COALESCE(r.r_dc, 0) AS display_costs,
       -COALESCE(f.volume, 0) * COALESCE(r.r_adj, 0) AS mb_adjustments
FROM plan_facts f
LEFT JOIN rates r ON r.plan_version = f.plan_version AND r.period = f.period AND r.sku = f.sku
WHERE f.forecast AND f.source_type <> 'Cost ADJ abs' AND f.plan_version IN (SELECT plan_version FROM runs)
UNION ALL
SELECT u.country, c.period, 'Cost ADJ abs', c.sku, c.customer, 0, 0, 0, 0, -c.amount
FROM cost_rates c JOIN runs u ON u.plan_version = c.plan_version
WHERE c.line_type = 'cost ADJ abs'
