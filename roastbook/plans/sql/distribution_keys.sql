WITH allv AS (SELECT plan_version, from_period AS v_from FROM plan_versions),
hruns AS (
  SELECT plan_version AS target_version, plan_version AS source_version, v_from - 100 AS p1,
         CASE WHEN v_from % 100 = 1 THEN v_from - 89 ELSE v_from - 1 END AS p2
  FROM allv
),
refvol AS (
  SELECT target_version AS plan_version, sku, customer, volume FROM (
    SELECT r.target_version, f.sku, f.customer, f.period, SUM(COALESCE(f.volume, 0)) AS volume
    FROM plan_facts f JOIN hruns r ON f.plan_version = r.source_version
    WHERE f.forecast = false AND f.period BETWEEN r.p1 AND r.p2
      AND f.sku IN (SELECT sku FROM sku_master WHERE COALESCE(active, false))
    GROUP BY r.target_version, f.sku, f.customer, f.period)
  WHERE volume > 0
),
peralt AS (
  SELECT r.plan_version, r.customer, COALESCE(s.sales_planning, 'NA') AS category, s.alternative_sku,
         SUM(r.volume) AS volume
  FROM refvol r JOIN sku_master s ON r.sku = s.sku
  GROUP BY r.plan_version, r.customer, COALESCE(s.sales_planning, 'NA'), s.alternative_sku
),
keys AS (
  SELECT a.*, t.total, CASE WHEN t.total <> 0 THEN a.volume / t.total ELSE 0 END AS share
  FROM peralt a JOIN (
    SELECT plan_version, customer, category, SUM(volume) AS total FROM peralt GROUP BY plan_version, customer, category
  ) t ON t.plan_version = a.plan_version AND t.customer IS NOT DISTINCT FROM a.customer AND t.category = a.category
)
SELECT plan_version, customer, category, alternative_sku, volume, total, share FROM keys
