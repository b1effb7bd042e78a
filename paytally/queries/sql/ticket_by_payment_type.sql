-- uses: first_monthly_figures
SELECT network_id, month,
       @rounded(10 * @exact(p2p_val_cr), @exact(p2p_vol_mn), 1) AS p2p_ticket_inr,
       @rounded(10 * @exact(p2m_val_cr), @exact(p2m_vol_mn), 1) AS p2m_ticket_inr
FROM first_monthly_figures
WHERE p2p_vol_mn IS NOT NULL OR p2m_vol_mn IS NOT NULL
