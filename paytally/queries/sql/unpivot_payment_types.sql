-- uses: first_monthly_figures
SELECT network_id, month, 'Total' AS type_name, banks_live, volume_mn, value_cr
FROM first_monthly_figures
UNION ALL
SELECT network_id, month, 'P2P', NULL, p2p_vol_mn, p2p_val_cr
FROM first_monthly_figures WHERE p2p_vol_mn IS NOT NULL
UNION ALL
SELECT network_id, month, 'P2M', NULL, p2m_vol_mn, p2m_val_cr
FROM first_monthly_figures WHERE p2m_vol_mn IS NOT NULL
