SELECT 'price_lists' AS source, plan_version, period, condition_level AS key_text,
       CAST(COUNT(*) AS BIGINT) AS occurrences, CAST(COUNT(DISTINCT price_per_piece) AS BIGINT) AS distinct_values
FROM price_lists GROUP BY plan_version, period, condition_level HAVING COUNT(*) > 1
UNION ALL
SELECT 'trade_terms', plan_version, period, concat_ws('|', customer, condition_level, kind),
       CAST(COUNT(*) AS BIGINT), CAST(COUNT(DISTINCT rate) AS BIGINT)
FROM trade_terms GROUP BY plan_version, period, customer, condition_level, kind HAVING COUNT(*) > 1
UNION ALL
SELECT 'cost_rates', plan_version, period, concat_ws('|', sku, line_type),
       CAST(COUNT(*) AS BIGINT), CAST(COUNT(DISTINCT amount) AS BIGINT)
FROM cost_rates WHERE line_type <> 'cost ADJ abs'
GROUP BY plan_version, period, sku, line_type HAVING COUNT(*) > 1
