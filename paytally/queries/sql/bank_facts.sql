-- The bank facts without their generated id.
-- uses: flow_rows, first_monthly_figures, dim_date, dim_bank
SELECT network_id, date_id, bank_id, @bigint(remitter_vol) AS remitter_vol,
       @bigint(beneficiary_vol) AS beneficiary_vol, remitter_val_cr, ben_val_cr
FROM flow_rows
JOIN first_monthly_figures USING (network_id, month)
JOIN dim_date USING (month)
JOIN dim_bank USING (bank_name)
