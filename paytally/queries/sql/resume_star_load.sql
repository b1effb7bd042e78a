-- uses: transaction_facts, bank_facts, dim_date
SELECT network_id, transaction_rows, count(*) FILTER (year < 2025) AS bank_rows_kept,
       count(*) FILTER (year >= 2025) AS bank_rows_added,
       TRY_CAST(sum(remitter_vol) AS BIGINT) AS remitter_total
FROM (SELECT network_id, count(*) AS transaction_rows FROM transaction_facts GROUP BY ALL)
LEFT JOIN (SELECT * FROM bank_facts JOIN dim_date USING (date_id)) USING (network_id)
GROUP BY ALL
