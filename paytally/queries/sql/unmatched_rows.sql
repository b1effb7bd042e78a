-- uses: delivered_keys, first_monthly_figures
SELECT * FROM (
    SELECT k.*, CASE WHEN k.month IS NULL THEN 'no_month'
                     WHEN bank_name IS NULL AND table_name = 'bank_flows' THEN 'no_bank'
                     WHEN s.month IS NULL THEN 'unknown_month' END AS reason
    FROM delivered_keys k
    LEFT JOIN first_monthly_figures s ON s.network_id = k.network_id AND s.month = k.month)
WHERE reason IS NOT NULL AND table_name <> 'bank_quality'
