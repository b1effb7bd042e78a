-- The bank table after a backfill, without its generated id.
-- uses: first_bank_deliveries
SELECT * EXCLUDE (row_id, received_at),
       if(received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00', 1, 2) AS batch
FROM first_bank_deliveries
