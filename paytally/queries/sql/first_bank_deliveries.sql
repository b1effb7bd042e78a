-- The first delivery for each network, month and bank; a null month equals itself.
-- uses: named_bank_deliveries
SELECT * FROM named_bank_deliveries
QUALIFY row_number() OVER (
    PARTITION BY network_id, report_month, bank_name ORDER BY received_at, row_id) = 1
