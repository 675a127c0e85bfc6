SELECT f.plan_version, f.period, f.source_type, f.sku, f.customer, COALESCE(f.volume, 0) AS volume,
       s.description, s.sales_planning, s.condition_level, s.profit_center, s.brand, s.prdha2,
       s.alternative_hierarchy, c.customer_name, c.planning_customer, c.condition_customer
FROM plan_facts f
LEFT JOIN sku_master s ON f.sku = s.sku
LEFT JOIN customer_master c ON f.customer = c.customer
