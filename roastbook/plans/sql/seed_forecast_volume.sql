WITH
-- include actual_splits
posted AS (
  SELECT s.plan_version, r.country, s.period, p.sku, p.customer, s.volume * p.split AS volume
  FROM sales s
  JOIN splits p ON p.plan_version = s.plan_version AND p.customer = s.planning_customer AND p.category = s.planning_category AND p.period = s.period
  JOIN runs r ON r.plan_version = s.plan_version
)
SELECT p.plan_version, p.country, p.period, 'FCVolume' AS source_type, true AS forecast, p.sku, p.customer, 'NonPromo' AS promo,
  'On' AS invoice_channel, CASE WHEN m.volume_type = 'TonLtr' THEN 'TonLtr' ELSE 'Ton' END AS volume_type, p.volume,
  COALESCE(p.volume / NULLIF(m.weight_kg, 0), 0) AS pieces, COALESCE(p.volume * m.cups_per_kg, 0) AS drinks,
  COALESCE(p.volume * m.discs_per_kg, 0) AS discs
FROM posted p JOIN sku_master m ON m.sku = p.sku
