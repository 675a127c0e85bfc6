WITH unlocked AS (SELECT plan_version FROM plan_versions WHERE NOT COALESCE(lower(trim(locked)) = 'y', false))
SELECT plan_version, period, source_type, sku, customer, ta_bdf_off_inv_tas,
       CASE WHEN plan_version IN (SELECT plan_version FROM unlocked) AND COALESCE(forecast, false)
                 AND COALESCE(starts_with(source_type, 'FDLF'), false)
            THEN COALESCE(ta_bdf_off_inv_tas, 0) ELSE list_fee END AS list_fee
FROM plan_facts
