-- uses: latest_bank_rows, typed_banks
SELECT network_id, bank_type, count(*) AS banks, @total(b.volume_mn) AS volume_mn,
       100 * @total(b.volume_mn)
           / nullif(sum(sum(@exact(b.volume_mn))) OVER (PARTITION BY network_id), 0) AS share_pct
FROM latest_bank_rows b JOIN typed_banks USING (bank_name)
GROUP BY network_id, bank_type
