-- uses: bank_facts, dim_bank
SELECT network_id, bank_name, bank_type, TRY_CAST(sum(remitter_vol) AS BIGINT) AS remitter_total,
       TRY_CAST(sum(beneficiary_vol) AS BIGINT) AS beneficiary_total
FROM bank_facts JOIN dim_bank USING (bank_id)
GROUP BY ALL
