WITH
slices AS (
  SELECT DISTINCT plan_version, country, period FROM plan_facts
  WHERE forecast = false AND COALESCE(displays, 0) <> 0
),
uplift AS (
  SELECT f.plan_version, f.country, f.period, 'DisplayCor' AS source_type, f.forecast, f.sku, f.customer, f.promo,
         f.invoice_channel, f.volume_type, f.displays, COALESCE(f.displays, 0) * b.net_weight AS volume
  FROM plan_facts f
  JOIN slices s ON s.plan_version = f.plan_version AND s.country = f.country AND s.period = f.period
  JOIN display_bom b ON b.sku = f.sku AND b.type = 'Display'
  WHERE NOT COALESCE(f.source_type = 'DisplayCor' AND NOT f.forecast, false) AND COALESCE(f.displays, 0) <> 0
),
offsets AS (
  SELECT u.plan_version, u.country, u.period, 'DisplayCor' AS source_type, u.forecast, b.sku AS sku,
         u.sku AS display_sku, u.customer, u.promo, u.invoice_channel, u.volume_type, u.displays,
         -COALESCE(u.displays, 0) * COALESCE(b.pieces, 0) * b.net_weight AS volume
  FROM uplift u JOIN display_bom b ON b.display_sku = u.sku AND b.type = 'SKU'
),
base AS (
  SELECT f.plan_version, f.period, f.sku, f.customer, SUM(COALESCE(f.volume, 0)) AS bv,
         SUM(COALESCE(f.cost_of_sales, 0)) AS bcos, SUM(COALESCE(f.display_costs, 0)) AS bdc
  FROM plan_facts f
  LEFT JOIN slices s ON s.plan_version = f.plan_version AND s.country = f.country AND s.period = f.period
  WHERE NOT COALESCE(f.source_type = 'DisplayCor', false)
    AND NOT (COALESCE(f.source_type = 'DsplCOGS' AND NOT f.forecast, false) AND s.plan_version IS NOT NULL)
  GROUP BY f.plan_version, f.period, f.sku, f.customer
),
cogs AS (
  SELECT o.plan_version, o.country, o.period, 'DsplCOGS' AS source_type, o.sku, o.display_sku, o.customer,
         CASE WHEN COALESCE(b.bv, 0) <> 0 THEN o.volume / b.bv ELSE 0 END * COALESCE(b.bcos, 0) AS cost_of_sales,
         CASE WHEN COALESCE(b.bv, 0) <> 0 THEN o.volume / b.bv ELSE 0 END * COALESCE(b.bdc, 0) AS display_costs
  FROM offsets o LEFT JOIN base b
    ON b.plan_version = o.plan_version AND b.period = o.period AND b.sku = o.sku AND b.customer = o.customer
)
SELECT * FROM uplift
