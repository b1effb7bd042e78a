-- Tidied bank flow deliveries with a month and a name.
SELECT row_id, network_id, received_at, @first_day(month) AS month, @strip(bank_name) AS bank_name,
       @finite(remitter_vol) AS remitter_vol, @finite(beneficiary_vol) AS beneficiary_vol,
       @finite(remitter_val_cr) AS remitter_val_cr, @finite(ben_val_cr) AS ben_val_cr
FROM bank_flows f
WHERE f.month IS NOT NULL AND @strip(f.bank_name) <> ''
