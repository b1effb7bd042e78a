-- uses: tidy_bank_deliveries
SELECT network_id, report_month, bank_name, row_id, volume_mn, approved_pct, bd_pct, td_pct,
       reversal_count_mn, reversal_success_pct,
       CASE WHEN max(received_at) OVER w < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'kept'
            WHEN min(received_at) OVER w < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 'updated'
            ELSE 'inserted' END AS action
FROM tidy_bank_deliveries
WINDOW w AS (PARTITION BY network_id, report_month, bank_name)
QUALIFY row_number() OVER (w ORDER BY received_at DESC, row_id DESC) = 1
