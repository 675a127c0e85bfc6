WITH
-- include actual_splits
sold AS (
  SELECT plan_version, planning_customer, planning_category, period, sum(volume) AS sales_volume FROM sales GROUP BY ALL
),
given AS (SELECT plan_version, customer, category, period, sum(split) AS split_sum FROM splits GROUP BY ALL),
compared AS (
  SELECT s.*, COALESCE(g.split_sum, 0) AS split_sum
  FROM sold s
  LEFT JOIN given g ON g.plan_version = s.plan_version AND g.customer = s.planning_customer AND g.category = s.planning_category AND g.period = s.period
)
SELECT *, sales_volume * (1 - split_sum) AS unsplit_volume FROM compared WHERE abs(split_sum - 1) > 0.000001
