-- uses: bank_rows
SELECT * FROM bank_rows QUALIFY report_month = max(report_month) OVER (PARTITION BY network_id)
