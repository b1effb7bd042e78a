-- uses: delivered_keys, first_monthly_figures
WITH rules AS (
    SELECT 'monthly_figures' AS table_name, unnest(['month_not_null', 'unique_key']) AS rule
    UNION ALL
    SELECT name, unnest(['month_not_null', 'unique_key', 'name_not_null', 'month_known',
                         'bank_known'])
    FROM (VALUES ('bank_quality'), ('bank_flows')) AS t(name)),
broken AS (
    SELECT table_name, 'month_not_null' AS rule, network_id FROM delivered_keys WHERE month IS NULL
    UNION ALL
    SELECT table_name, 'name_not_null', network_id FROM delivered_keys WHERE bank_name IS NULL
    UNION ALL
    SELECT table_name, 'unique_key', network_id FROM delivered_keys
    WHERE month IS NOT NULL AND (bank_name IS NOT NULL OR table_name = 'monthly_figures')
    QUALIFY row_number() OVER (PARTITION BY table_name, network_id, month, bank_name) > 1
    UNION ALL
    SELECT table_name, 'month_known', network_id
    FROM delivered_keys ANTI JOIN first_monthly_figures USING (network_id, month)
    WHERE month IS NOT NULL
    UNION ALL
    SELECT table_name, 'bank_known', network_id
    FROM delivered_keys ANTI JOIN stored_banks USING (bank_name)
    WHERE bank_name IS NOT NULL)
SELECT table_name, rule, count(network_id) AS violations, count(DISTINCT network_id) AS networks
FROM rules LEFT JOIN broken USING (table_name, rule)
GROUP BY ALL
