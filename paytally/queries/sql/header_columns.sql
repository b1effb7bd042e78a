-- Each header cell of a readable file, with its position from 1 and the column it stands for.
-- uses: sheet_headers
SELECT profile, network_id, path, place, h AS header, CASE profile
    WHEN 'yearly' THEN CASE
        WHEN h LIKE '%month%' THEN 'month'
        WHEN h LIKE '%bank%' THEN 'banks_live'
        WHEN h LIKE '%volume%' THEN 'volume_mn'
        WHEN h LIKE '%value%' THEN 'value_cr' END
    WHEN 'bank_quality' THEN CASE
        WHEN h = 'bank' OR h LIKE '%bank%' AND h LIKE '%name%' THEN 'bank_name'
        WHEN h LIKE '%volume%' THEN 'volume_mn'
        WHEN h LIKE '%approved%' THEN 'approved_pct'
        WHEN h LIKE '%bd%' OR h LIKE '%business decline%' THEN 'bd_pct'
        WHEN h LIKE '%td%' OR h LIKE '%technical decline%' THEN 'td_pct'
        WHEN h LIKE '%reversal%' AND h LIKE '%count%' THEN 'reversal_count_mn'
        WHEN h LIKE '%reversal%' AND h LIKE '%success%' THEN 'reversal_success_pct' END
    WHEN 'monthly' THEN CASE
        WHEN h LIKE '%month%' THEN 'month'
        WHEN h LIKE '%bank%' AND h LIKE '%live%' THEN 'banks_live'
        WHEN h LIKE '%p2p%' AND h LIKE '%volume%' THEN 'p2p_vol_mn'
        WHEN h LIKE '%p2p%' AND h LIKE '%value%' THEN 'p2p_val_cr'
        WHEN h LIKE '%p2m%' AND h LIKE '%volume%' THEN 'p2m_vol_mn'
        WHEN h LIKE '%p2m%' AND h LIKE '%value%' THEN 'p2m_val_cr'
        WHEN h LIKE '%volume%' OR h LIKE '%transaction%' AND h NOT LIKE '%value%' THEN 'volume_mn'
        WHEN h LIKE '%value%' OR h LIKE '%amount%' THEN 'value_cr' END
    ELSE CASE
        WHEN h = 'bank' OR h LIKE '%bank%' AND h LIKE '%name%' THEN 'bank_name'
        WHEN h LIKE '%month%' THEN 'month'
        WHEN h LIKE '%remitter%' AND h LIKE '%vol%' THEN 'remitter_vol'
        WHEN h LIKE '%remitter%' AND h LIKE '%val%' THEN 'remitter_val_cr'
        WHEN h LIKE '%beneficiary%' AND h LIKE '%vol%' THEN 'beneficiary_vol'
        WHEN h LIKE '%beneficiary%' AND h LIKE '%val%' THEN 'ben_val_cr' END
    END AS column_name
FROM (
    SELECT profile, network_id, path, generate_subscripts(header, 1) AS place,
           coalesce(lower(@strip(unnest(header))), '') AS h
    FROM sheet_headers WHERE NOT is_damaged)
