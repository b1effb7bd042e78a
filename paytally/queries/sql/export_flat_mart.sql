-- uses: fy_summary, first_monthly_figures, latest_bank_rows, first_bank_deliveries
WITH exported AS (
    SELECT 'fy_summary' AS relation, network_id, total_vol_mn AS volume FROM fy_summary
    UNION ALL SELECT 'growth_momentum', network_id, volume_mn FROM first_monthly_figures
    UNION ALL SELECT 'bank_market_share', network_id, volume_mn FROM latest_bank_rows
    UNION ALL SELECT 'monthly', network_id, volume_mn FROM first_monthly_figures
    UNION ALL SELECT 'bank_performance', network_id, volume_mn FROM first_bank_deliveries)
SELECT relation, 'exported' AS status, count(network_id) AS row_count,
       count(network_id) - count(volume) AS null_volumes, @total(volume) AS volume_sum
FROM (SELECT unnest(['fy_summary', 'growth_momentum', 'bank_market_share', 'monthly',
                     'bank_performance']) AS relation)
LEFT JOIN exported USING (relation)
GROUP BY relation
