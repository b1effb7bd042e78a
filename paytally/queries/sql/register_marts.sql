-- uses: first_monthly_figures, first_bank_deliveries, fy_summary, latest_bank_rows, dim_date
-- uses: dim_bank, transaction_facts, bank_facts, bank_totals
SELECT 'flat' AS mart, 'monthly' AS relation, 'table' AS kind, count(*) AS row_count
FROM first_monthly_figures
UNION ALL SELECT 'flat', 'bank_performance', 'table', count(*) FROM first_bank_deliveries
UNION ALL SELECT 'flat', 'fy_summary', 'view', count(*) FROM fy_summary
UNION ALL SELECT 'flat', 'growth_momentum', 'view', count(*) FROM first_monthly_figures
UNION ALL SELECT 'flat', 'bank_market_share', 'view', count(*) FROM latest_bank_rows
UNION ALL SELECT 'star', 'dim_date', 'table', count(*) FROM dim_date
UNION ALL SELECT 'star', 'dim_bank', 'table', count(*) FROM dim_bank
UNION ALL SELECT 'star', 'dim_payment_type', 'table', 5
UNION ALL SELECT 'star', 'fact_transactions', 'table', count(*) FROM transaction_facts
UNION ALL SELECT 'star', 'fact_bank_performance', 'table', count(*) FROM bank_facts
UNION ALL SELECT 'star', 'monthly_overview', 'view', count(*) FROM first_monthly_figures
UNION ALL SELECT 'star', 'bank_totals', 'view', count(*) FROM bank_totals
UNION ALL SELECT 'star', 'payment_type_split', 'view', count(*) FROM transaction_facts
