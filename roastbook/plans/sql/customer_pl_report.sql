WITH
-- include report_roles
-- include measures
rows AS (
  SELECT c.condition_customer, s.profit_center, r.role, m.period % 100 <= (SELECT from_period % 100 FROM run) AS to_date, x.line, x.amount
  FROM m
  JOIN roles r ON r.plan_version = m.plan_version
  LEFT JOIN sku_master s ON s.sku = m.sku
  LEFT JOIN customer_master c ON c.customer = m.customer,
  LATERAL (
    SELECT unnest(['volume', 'gos', 'nis', 'trade_spend', 'nos', 'cogs', 'gp', 'ap', 'wd', 'osa', 'ebit']) AS line,
           unnest([COALESCE(m.volume, 0), x_gos, x_nis, x_ts, x_nos, x_cogs, x_gp, x_ap, x_wd, x_osa, x_ebit]) AS amount
  ) x
  WHERE m.country = (SELECT country FROM run)
),
spans AS (SELECT unnest(['ytd', 'ytg', 'fy']) AS span),
sums AS (
  SELECT condition_customer, profit_center, line, span,
    COALESCE(sum(amount) FILTER (WHERE role = 'plan' AND (span = 'fy' OR to_date = (span = 'ytd'))), 0) AS plan,
    COALESCE(sum(amount) FILTER (WHERE role = 'ref1' AND (span = 'fy' OR to_date = (span = 'ytd'))), 0) AS ref1,
    COALESCE(sum(amount) FILTER (WHERE role = 'ref2' AND (span = 'fy' OR to_date = (span = 'ytd'))), 0) AS ref2,
    COALESCE(sum(amount) FILTER (WHERE role = 'ref3' AND (span = 'fy' OR to_date = (span = 'ytd'))), 0) AS ref3
  FROM rows, spans
  GROUP BY ALL
)
SELECT *, plan - ref1 AS var1, plan - ref2 AS var2, plan - ref3 AS var3 FROM sums
