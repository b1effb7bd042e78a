-- uses: named_bank_deliveries
SELECT * FROM named_bank_deliveries WHERE report_month IS NOT NULL
