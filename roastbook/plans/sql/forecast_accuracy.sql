WITH
a AS (
  SELECT country, period, sku, customer, round(sum(COALESCE(volume, 0)), 3) AS a
  FROM plan_facts WHERE plan_version = 'ACTUALS' AND NOT forecast GROUP BY ALL
),
f AS (
  SELECT plan_version, country, period, sku, customer, round(sum(COALESCE(volume, 0)), 3) AS f
  FROM plan_facts WHERE plan_version <> 'ACTUALS' AND forecast GROUP BY ALL
),
months AS (SELECT DISTINCT plan_version, country, period FROM f SEMI JOIN a USING (country, period)),
wanted AS (SELECT plan_version, a.* FROM months JOIN a USING (country, period)),
both_sides AS (
  SELECT COALESCE(w.plan_version, f.plan_version) AS plan_version, COALESCE(w.country, f.country) AS country,
    COALESCE(w.period, f.period) AS period, COALESCE(w.sku, f.sku) AS sku, COALESCE(f.f, 0) AS f, COALESCE(w.a, 0) AS a
  FROM wanted w
  FULL JOIN (SELECT * FROM f SEMI JOIN months USING (plan_version, country, period)) f
    ON w.plan_version = f.plan_version AND w.country = f.country AND w.period = f.period AND w.sku = f.sku
    AND COALESCE(w.customer, '') = COALESCE(f.customer, '')
)
SELECT plan_version, country, period, COALESCE(s.sales_planning, 'NA') AS category, sum(f) AS forecast_volume,
  sum(a) AS actual_volume, sum(f) - sum(a) AS bias, sum(abs(f - a)) AS abs_error,
  CASE WHEN sum(abs(a)) <> 0 THEN sum(abs(f - a)) / sum(abs(a)) END AS error_share
FROM both_sides b LEFT JOIN sku_master s ON s.sku = b.sku
GROUP BY ALL
