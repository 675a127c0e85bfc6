SELECT deal_key, plan_version, 'no scope' AS reason FROM lump_deals
WHERE deal_key NOT IN (SELECT deal_key FROM deal_marks)
UNION ALL SELECT deal_key, plan_version, 'zero divisor' FROM lump_deals WHERE divisor = 0
UNION ALL SELECT deal_key, plan_version, 'ends before start' FROM lump_deals WHERE to_period < from_period
