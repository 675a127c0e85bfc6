WITH
-- include report_roles
-- include measures
skus AS (
  SELECT s.profit_center, m.sku,
    round(COALESCE(sum(m.volume) FILTER (WHERE m.plan_version = p.plan_version), 0), 3) AS vp,
    round(COALESCE(sum(m.volume) FILTER (WHERE m.plan_version = r.plan_version), 0), 3) AS vr,
    COALESCE(sum(x_nos) FILTER (WHERE m.plan_version = p.plan_version), 0) AS sp,
    COALESCE(sum(x_nos) FILTER (WHERE m.plan_version = r.plan_version), 0) AS sr
  FROM m
  JOIN roles p ON p.role = 'plan'
  JOIN roles r ON r.role = 'ref1'
  LEFT JOIN sku_master s ON s.sku = m.sku
  WHERE m.country = (SELECT country FROM run) AND m.plan_version IN (p.plan_version, r.plan_version)
  GROUP BY ALL
),
alike AS (
  SELECT profit_center, (sum(vp) - sum(vr)) * sum(sr) / sum(vr) AS volume_effect, sum((vp - vr) * sr / vr) AS at_own_price,
    sum(sp - vp * sr / vr) AS price_effect
  FROM skus WHERE vp > 0 AND vr > 0 GROUP BY profit_center
),
others AS (SELECT profit_center, sum(sp - sr) AS effect FROM skus WHERE NOT (vp > 0 AND vr > 0) GROUP BY profit_center),
totals AS (SELECT profit_center, sum(sr) AS ref_nos, sum(sp) AS plan_nos FROM skus GROUP BY profit_center)
SELECT t.profit_center, ref_nos, plan_nos, COALESCE(volume_effect, 0) AS volume_effect,
  COALESCE(at_own_price - volume_effect, 0) AS mix_effect, COALESCE(price_effect, 0) AS price_effect,
  COALESCE(o.effect, 0) AS assortment_effect
FROM totals t
LEFT JOIN alike a ON a.profit_center IS NOT DISTINCT FROM t.profit_center
LEFT JOIN others o ON o.profit_center IS NOT DISTINCT FROM t.profit_center
