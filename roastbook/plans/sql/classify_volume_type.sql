SELECT sku, CASE WHEN bool_or(COALESCE(volume_type = 'TonLtr', false)) THEN 'TonLtr' ELSE 'Ton' END AS volume_type
FROM sku_master GROUP BY sku
