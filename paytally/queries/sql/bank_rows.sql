-- uses: first_bank_deliveries
SELECT * EXCLUDE (row_id, received_at) FROM first_bank_deliveries WHERE report_month IS NOT NULL
