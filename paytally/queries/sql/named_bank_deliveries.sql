-- Tidied bank quality deliveries with a proper name, dated or not.
SELECT row_id, network_id, received_at, @first_day(report_month) AS report_month,
       @strip(bank_name) AS bank_name, @finite(volume_mn) AS volume_mn,
       @finite(approved_pct) AS approved_pct, @finite(bd_pct) AS bd_pct, @finite(td_pct) AS td_pct,
       @finite(reversal_count_mn) AS reversal_count_mn,
       @finite(reversal_success_pct) AS reversal_success_pct
FROM bank_quality q
WHERE length(@strip(q.bank_name)) > 2
