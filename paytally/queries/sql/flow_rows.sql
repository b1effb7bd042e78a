-- uses: flow_deliveries
SELECT * FROM flow_deliveries
QUALIFY row_number() OVER (
    PARTITION BY network_id, month, bank_name ORDER BY received_at, row_id) = 1
