SELECT DISTINCT * FROM (
    SELECT row_id, network_id, report_month, bank_name, CASE
        WHEN coalesce(length(@strip(bank_name)), 0) <= 2 THEN 'no_name'
        WHEN report_month IS NULL THEN 'no_month'
        WHEN coalesce(@finite(volume_mn), -1) < 0 THEN 'bad_volume'
        WHEN len(list_filter([approved_pct, bd_pct, td_pct, reversal_success_pct],
                             lambda r: isfinite(r) AND r NOT BETWEEN 0 AND 100)) > 0
            THEN 'rate_range'
        WHEN abs(@exact(@finite(approved_pct)) + @exact(@finite(bd_pct))
                 + @exact(@finite(td_pct)) - 100) > 1 THEN 'rate_sum' END AS reason
    FROM bank_quality)
WHERE reason IS NOT NULL
