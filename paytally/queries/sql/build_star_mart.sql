-- uses: combined_series, conform_bank_flows
WITH flows AS (
    SELECT * FROM conform_bank_flows SEMI JOIN combined_series USING (network_id)
    QUALIFY row_number() OVER (
        PARTITION BY network_id, month, bank_name ORDER BY path, row_idx) = 1),
amounts AS (
    SELECT volume_mn, value_cr FROM combined_series
    UNION ALL SELECT p2p_vol_mn, p2p_val_cr FROM combined_series WHERE p2p_vol_mn IS NOT NULL
    UNION ALL SELECT p2m_vol_mn, p2m_val_cr FROM combined_series WHERE p2m_vol_mn IS NOT NULL)
SELECT 'fact_transactions' AS table_name, count(*) AS row_count, @total(volume_mn) AS volume_sum,
       @total(value_cr) AS value_sum
FROM amounts
UNION ALL
SELECT 'fact_bank_performance', count(*), @total(@bigint(remitter_vol)), @total(remitter_val_cr)
FROM flows SEMI JOIN combined_series USING (network_id, month)
UNION ALL SELECT 'dim_date', count(DISTINCT month), NULL, NULL FROM combined_series
UNION ALL SELECT 'dim_bank', count(DISTINCT bank_name), NULL, NULL FROM flows
UNION ALL SELECT 'dim_payment_type', 5, NULL, NULL
